"""Scratch folders are removed only if this run made them."""

import pytest

from reckon.session import remove_scratch, scratch_dir


def test_only_own_scratch_folders_are_removed(spark, tmp_path):
    path = scratch_dir(spark, "test")
    spark.range(3).write.parquet(path)
    remove_scratch(spark, path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    for other in (path, str(tmp_path)):
        with pytest.raises(ValueError):
            remove_scratch(spark, other)
