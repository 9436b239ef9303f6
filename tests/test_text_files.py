"""Text files read by ranges of bytes give back every line."""

import pytest

from reckon.sources.text import read_text_files

# Made-up file contents with everything that line readers tend to lose.
FILES = {
    "empty": "", "line feed": "\n", "one": "a", "ended": "a\n", "two ends": "a\n\n", "mark": "﻿", "marked": "﻿x\r\n\ny",
    "marked and ended": "﻿x\n", "three": "abc", "returns": "a\rb\r\nc\r", "in/folder/large": "line one\n" * 1_000 + "é end",
    "long lines": "x" * 5_000 + "\n" + "y" * 3_000 + "\n\n", "_hidden": "no",
}


@pytest.mark.parametrize("charset", ["UTF-8", "ISO-8859-1"])
@pytest.mark.parametrize("block", [97, 1_000, 1 << 20])
def test_lines_are_exact_however_files_are_cut(spark, tmp_path, charset, block):
    for name, text in FILES.items():
        if charset == "UTF-8" or "﻿" not in text:
            path = tmp_path / name.replace(" ", "-")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode(charset))
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = read_text_files(spark, str(tmp_path), charset)
        found = {}
        for row in lines.collect():
            found.setdefault(row.file_name, {})[row.line_no] = row.value
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {name.replace(" ", "-"): dict(enumerate(text.split("\n"), 1)) for name, text in FILES.items()
                if not name.startswith("_") and (charset == "UTF-8" or "﻿" not in text)}
    assert found == expected
