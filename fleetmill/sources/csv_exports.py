"""Read directories of CSV exports as sheet rows.

Spark's CSV reader requires one schema for all files, doesn't number records and cannot split a file with
multiline fields. Each depot uses its own header, so records and fields are parsed here instead, using
regular expressions that run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from fleetmill.operators.ordering import (
    SortedGroups,
    last_before,
    sum_after,
    sum_before,
)
from fleetmill.operators.sheets import FILE_KEY
from fleetmill.sources.folders import COMPRESSION_SUFFIX_PATTERN, FileSource

MAX_WHOLE_FILE_BYTES = 16 * 2**20

# A field is an optional quoted section followed by unquoted text. An unclosed quote extends to the end of the input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_csv_file() -> Column:
    return col("file_name").rlike(rf"\.(?i:csv)(?:{COMPRESSION_SUFFIX_PATTERN})?\z")


def read_csv_rows(
    source: FileSource, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the records of every CSV file, treating each file as one sheet.

    Files with a compression suffix such as '.gz' are decompressed regardless of size and assumed to end with a newline.
    Other files of up to ``max_whole_file_bytes`` are each read by one task, without a shuffle. Larger files are split
    across tasks.
    """
    is_compressed = col("path").rlike(rf"{COMPRESSION_SUFFIX_PATTERN}\z")
    read_by_line = is_compressed | (col("length") > max_whole_file_bytes)
    files_df = source.whole()
    records_df = _split_files_into_records(files_df.where(~read_by_line))
    if not files_df.where(read_by_line).isEmpty():
        file_size = when(~is_compressed, col("length")).alias("file_size")
        lines_df = source.lines(read_by_line).select(
            *FILE_KEY, file_size, "place", "line"
        )
        records_df = records_df.unionByName(_merge_lines_into_records(lines_df))
    return records_df.select(
        *FILE_KEY,
        lit(1).alias("sheet_no"),
        "row_no",
        _parse_fields(col("record")).alias("cells"),
    )


def _split_files_into_records(files_df: DataFrame) -> DataFrame:
    text = regexp_replace(col("content").cast("string"), rf"\A{_BYTE_ORDER_MARK}", "")
    records = array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")
    exploded_df = files_df.select(
        *FILE_KEY, posexplode(records).alias("index", "record")
    )
    return exploded_df.select(*FILE_KEY, (col("index") + 1).alias("row_no"), "record")


def _merge_lines_into_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records, detecting lines that start inside quotes without reading the file sequentially.

    Each line preserves the in-quotes state, toggles it (``flips``), or resets it to a fixed value (``settles``). The
    state at any line is therefore the value of the last reset, inverted once for each toggling line since.
    """
    line = col("line")
    open_from_outside = line.rlike(_ENDS_IN_QUOTES)
    open_from_inside = concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)
    quote_transitions = {
        "flips": (open_from_outside & ~open_from_inside).cast("int"),
        "settles": when(
            open_from_outside == open_from_inside, open_from_outside.cast("int")
        ),
    }
    # Only a file's last line can lack a trailing newline. The text reader has already stripped any byte-order mark.
    remaining_bytes = col("file_size") - col("offset") - octet_length(line)
    is_unterminated = (col("lines_left") == 0) & remaining_bytes.isin(
        0, len(_BYTE_ORDER_MARK.encode())
    )
    text = when(is_unterminated, line).otherwise(concat(line, lit("\n")))
    starts_in_quotes = (zeroifnull("settled") + col("flipped")) % 2 == 1
    is_record_start = ~starts_in_quotes & ~text.isin("", "\n", "\r\n")

    record_lines_df = (
        SortedGroups(lines_df.withColumns(quote_transitions), FILE_KEY, ["place"])
        .scan(
            flipped=sum_before(col("flips")),
            offset=sum_before(octet_length(line) + 1),
            lines_left=sum_after(lit(1)),
        )
        .scan(settled=last_before(col("settles") + col("flipped")))
        .scan(started=sum_before(is_record_start.cast("int")))
        .rows.where(starts_in_quotes | is_record_start)
    )
    row_no = (col("started") + is_record_start.cast("int")).cast("int")
    sorted_lines = sort_array(collect_list(struct("offset", text.alias("text"))))[
        "text"
    ]
    record = regexp_extract(array_join(sorted_lines, ""), _RECORD, 0)
    return record_lines_df.groupBy(*FILE_KEY, row_no.alias("row_no")).agg(
        record.alias("record")
    )


def _parse_fields(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted field values."""
    pattern = lit(rf',(?:"({_QUOTED_TEXT})"?+)?+([^,]*+)')
    quoted, plain = (
        regexp_extract_all(concat(lit(","), record), pattern, group) for group in (1, 2)
    )
    unquoted = zip_with(
        quoted,
        plain,
        lambda text, rest: concat(replace(text, lit('""'), lit('"')), rest),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))
