"""Test suite. Set TEST_DATA_DIR to the directory that contains the sf0.001, sf0.01 and sf0.1 datasets."""
