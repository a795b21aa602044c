"""Column expressions over corpus paths.

A corpus file is known by its path relative to the corpus root: the part after the
first ``corpus/``. The same file can be mounted under different roots, so this
relative path, not the absolute one, is the key that documents, files and the
catalog share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORPUS_MARK = "corpus/"


def rel_path(path: Column | str) -> Column:
    """The part of ``path`` after its first ``corpus/``; NULL when there is none."""
    p = F.col(path) if isinstance(path, str) else path
    pos = F.instr(p, CORPUS_MARK)
    return F.when(pos > 0, p.substr(pos + len(CORPUS_MARK), F.length(p)))


def base_name(path: Column | str) -> Column:
    """The file name: the part of ``path`` after its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def shard_of(rel: Column | str) -> Column:
    """The first folder of a relative path as an int when it is exactly three digits."""
    r = F.col(rel) if isinstance(rel, str) else rel
    digits = F.regexp_extract(r, r"^([0-9]{3})/", 1)
    return F.when(digits != "", digits.cast("int"))


def has_suffix(path: Column | str, suffix: str) -> Column:
    """Case-sensitive test that the file name ends with ``suffix``."""
    return base_name(path).endswith(F.lit(suffix))
