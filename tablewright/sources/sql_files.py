"""Read folders of SQL files and split the files into statements."""

import posixpath
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tablewright.operators.stack import union_all
from tablewright.runtime.sizes import collect_bounded
from tablewright.sources.landing import source_file_name

MAX_SQL_FILES = 100_000

_TOKEN = re.compile(
    r"""
      (?P<end>;)
    | (?P<skip>\s+ | --(?:\\\n|[^\r\n])*+)
    | (?P<comment>/\*)
    | [rR]'[^']*' | [rR]"[^"]*"
    | '(?:[^'\\]|\\.)*+'? | "(?:[^"\\]|\\.)*+"? | `[^`]*`?
    | \w+ | .
    """,
    re.VERBOSE | re.DOTALL,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")


@dataclass(frozen=True)
class SqlFile:
    """The statements of one SQL file. ``path`` has the form ``<folder name>/<file name>``."""

    path: str
    statements: tuple[str, ...]

    @property
    def stem(self) -> str:
        """The file name up to its first dot."""
        return posixpath.basename(self.path).partition(".")[0]


def read_sql_files(spark: SparkSession, folders: Iterable[str]) -> list[SqlFile]:
    """Read every file in the folders as a ``SqlFile``, sorted by path."""
    return sql_files(read_whole_files(spark, folders))


def read_whole_files(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Return one row with ``file_path`` and ``file_text`` per non-empty file."""
    return union_all(
        spark.read.text(folder, wholetext=True).select(
            concat_ws(
                "/", lit(posixpath.basename(folder.rstrip("/"))), source_file_name()
            ).alias("file_path"),
            col("value").alias("file_text"),
        )
        for folder in folders
    )


def sql_files(files_df: DataFrame) -> list[SqlFile]:
    """Collect a DataFrame of ``file_path`` and ``file_text`` into ``SqlFile`` objects, sorted by path."""
    rows = collect_bounded(
        files_df.select("file_path", "file_text"), MAX_SQL_FILES, "SQL files"
    )
    return [
        SqlFile(path, split_statements(text.removeprefix("\N{BYTE ORDER MARK}")))
        for path, text in sorted(rows)
    ]


def split_statements(text: str) -> tuple[str, ...]:
    """Split SQL on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    statements = []
    start = position = 0
    has_code = False
    while token := _TOKEN.match(text, position):
        position = token.end()
        if token.lastgroup == "end":
            if has_code:
                statements.append(text[start : token.start()].strip())
            start, has_code = position, False
        elif token.lastgroup == "comment":
            # Treat an unclosed comment as code so Spark reports it; otherwise checks would be silently skipped.
            comment_end = _find_comment_end(text, position)
            has_code |= comment_end is None
            position = comment_end or len(text)
        elif token.lastgroup != "skip":
            has_code = True
    if has_code:
        statements.append(text[start:].strip())
    return tuple(statements)


def _find_comment_end(text: str, position: int) -> int | None:
    """Return the end offset of the block comment open at ``position``, or None if unclosed. Handles nesting."""
    depth = 1
    for delimiter in _COMMENT_BRACKET.finditer(text, position):
        depth += 1 if delimiter.group() == "/*" else -1
        if depth == 0:
            return delimiter.end()
    return None
