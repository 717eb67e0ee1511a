"""Built-in license templates: standard notices, short license texts and common license references."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Common license names by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0",),
    "EPL-2.0": ("Eclipse Public License v2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "Unlicense": ("Unlicense",),
}

# Title, version and publication date of each GNU license.
GNU_VERSIONS = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# Title lines from the full texts of other licenses.
LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for
more details. You should have received a copy of the {title} along with this program."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# License texts or standard file headers for the other licenses.
LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "BSD-2-Clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        https://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def get_builtin_templates() -> list[tuple[str, str]]:
    """Return all built-in templates as (license identifier, template text) pairs."""
    templates = [*LICENSE_TEXTS.items(), *LICENSE_TITLES.items()]
    for license_id, names in LICENSE_NAMES.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for name in names:
            article = "" if name.startswith("CC") else "the "
            prefixes = (
                "Licensed under",
                "Released under",
                "Distributed under",
                "This work is licensed under",
            )
            templates += [
                (license_id, f"{prefix} {article}{name}.") for prefix in prefixes
            ]
    for license_id, (title, version, published_date) in GNU_VERSIONS.items():
        notice = GNU_NOTICE.format(title=title, version=version)
        texts = (
            f"{title} Version {version}, {published_date}",
            notice,
            f"{notice} {GNU_DISCLAIMER.format(title=title)}",
        )
        templates += [(license_id, text) for text in texts]
    return templates
