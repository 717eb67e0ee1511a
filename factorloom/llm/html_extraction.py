"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

Each page is processed independently, so there is no shuffle and no site can become a hot key.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factorloom.llm.arrays import slice_batches
from factorloom.llm.corpus import sanitize_utf8
from factorloom.llm.html_blocks import parse_blocks
from factorloom.llm.path_ratios import select_content_blocks

_RESULT_SCHEMA = pa.schema(
    {"text": pa.string(), "n_blocks": pa.int64(), "n_kept_blocks": pa.int64()}
)


def extract_main_text(
    pages: DataFrame,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``passthrough_cols``, ``text``, ``n_blocks`` and ``n_kept_blocks``; other columns are dropped. A tag
    path is kept if it scores at least ``threshold`` times the page's best path score.

    ``text`` is the kept blocks in document order, joined by single spaces, with character references decoded and
    whitespace normalized. It is empty for null, empty and boilerplate-only pages. Pages are parsed in full, even
    if very long, deeply nested or malformed. Duplicate rows are preserved, and empty input gives empty output.
    """
    html_df = pages.select(*passthrough_cols, sanitize_utf8("html"))
    schema = (
        StructType(html_df.schema.fields[:-1])
        .add("text", "string")
        .add("n_blocks", "long")
    )
    return html_df.mapInArrow(
        partial(_extract_batches, threshold), schema.add("n_kept_blocks", "long")
    )


def _extract_batches(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        results = []
        for html in batch["html"].to_pylist():
            blocks, paths = parse_blocks(html)
            content_blocks = select_content_blocks(blocks, paths, threshold)
            results.append(
                (
                    " ".join(block.text for block in content_blocks),
                    len(blocks),
                    len(content_blocks),
                )
            )
        output_batch = batch.drop_columns(["html"])
        for field, values in zip(_RESULT_SCHEMA, zip(*results)):
            output_batch = output_batch.append_column(
                field, pa.array(values, field.type)
            )
        yield output_batch
