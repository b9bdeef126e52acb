"""Rebuilding CSV records from the physical lines of count files, and typing them.

Raw files arrive as numbered lines (`source_file`, `line_no`, `line`). Lines are
stripped of a byte-order mark and surrounding spaces and tabs; blank lines are
dropped. A line with exactly 11 comma-separated fields (quote-blind) is a
record; wider lines are rejected. Shorter lines are fragments of a record that
spilled over line breaks: they are concatenated in order, without separator,
and become a record when they reach 11 fields. A fragment that would overshoot
rejects the buffer and starts a new one. A leftover buffer without commas is
put in front of the next full line; any other leftover is rejected.

The rules make one automaton: its state is the number of commas in the open
buffer, a line either joins the buffer or opens a new one, and a buffer with all
its commas is a record. A full line is a buffer that is complete at once.

Spark plan, built to work on files and runs of any size:

1. Only line numbers and comma counts are shuffled, not text. Windows over
   blocks of 2**20 line numbers and a small table of block totals find the
   fragments and the full lines right behind them, with the number of full
   lines before each, which names the run of fragments.
2. Each run is folded in line order. Runs of over 2**10 lines are cut into pieces
   first. Each piece is folded once for every state it may be entered in; these
   short tables are followed from piece to piece, in two levels, to learn how each
   piece is really entered. So a file made only of fragments is spread over tasks.
3. The result, the first line of each such line's buffer, is stored. It is
   usually small, so Spark joins it to the text by broadcast; all other full
   lines are records where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.sources.storage import spread, stored
from pedalflow.functions import (
    comma_count,
    null_token,
    parse_count,
    parse_date,
    parse_time_s,
    strip_line,
)

BLOCK_BITS = 20
PIECE_BITS = 10
REJECT_COLUMNS = ["source_file", "line_no", "text", "reason"]
RECORD_COLUMNS = ["source_file", "line_no", "record", "n_lines"]
PARSED_COLUMNS = ["source_file", "line_no", *schemas.COUNT_COLUMNS]

INCOMPLETE = "incomplete_record"

#: State of the open buffer: its commas (-1 without a buffer) and first line (NULL if opened before the piece).
_NO_BUFFER = "named_struct('commas', -1, 'first', CAST(NULL AS BIGINT))"


def _step(state: str, line: str, full_commas: int) -> str:
    """SQL for the state behind a line."""
    opens = f"({state}.commas < 0 OR {state}.commas + {line}.commas > {full_commas})"
    total = f"IF({opens}, 0, {state}.commas) + {line}.commas"
    return (f"named_struct('commas', IF({total} = {full_commas}, -1, {total}), "
            f"'first', IF({opens}, {line}.line_no, {state}.first))")


def _follow(state: str, exits: str) -> str:
    """SQL for the state behind a piece, from its exits by entry state."""
    found = f"{exits}[{state}.commas + 1]"
    return f"named_struct('commas', {found}.commas, 'first', coalesce({found}.first, {state}.first))"


def _exits(items: str, step: str, full_commas: int) -> Column:
    """State behind all items for each state before them; `step` is SQL over s (state) and e (item)."""
    return F.expr(f"transform(sequence(-1, {full_commas - 1}), c -> aggregate({items}, "
                  f"named_struct('commas', c, 'first', CAST(NULL AS BIGINT)), (s, e) -> {step}))")


def _states(items: str, entry: str, step: str, start: int) -> str:
    """SQL for the state before (`start` = 1) or behind (`start` = 2) each item, in order."""
    step = step.replace("s.", "element_at(a, -1).")
    return f"slice(aggregate({items}, array({entry}), (a, e) -> array_append(a, {step})), {start}, size({items}))"


def _entered(pieces: DataFrame, full_commas: int) -> DataFrame:
    """How each piece of a run is entered: source_file, run, piece, entry."""
    run, follow = ["source_file", "run"], _follow("s", "e.exits")
    listed = F.sort_array(F.collect_list(F.struct("piece", "exits")))
    groups = (pieces.withColumn("exits", _exits("lines", _step("s", "e", full_commas), full_commas))
              .groupBy(*run, F.shiftright("piece", PIECE_BITS).alias("part")).agg(listed.alias("pieces"))
              .withColumn("exits", _exits("pieces", follow, full_commas)))
    entries = (groups.groupBy(*run).agg(F.sort_array(F.collect_list(F.struct("part", "exits"))).alias("parts"))
               .select(*run, F.expr(f"inline(arrays_zip(parts.part, {_states('parts', _NO_BUFFER, follow, 1)}))").alias("part", "entry")))
    return (groups.join(entries, [*run, "part"])
            .select(*run, F.expr(f"inline(arrays_zip(pieces.piece, {_states('pieces', 'entry', follow, 1)}))").alias("piece", "entry")))


def stripped_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines, stripped, with their comma count."""
    text, commas = strip_line("line"), comma_count("line")
    return (lines.where((commas > 0) | (text != ""))
            .select("source_file", "line_no", text.alias("text"), commas.alias("commas")))


def _buffers(body: DataFrame, full_commas: int) -> DataFrame:
    """Fragments and the full lines right behind them, each with the first line of its buffer.

    Returns source_file, line_no, first, and last_line, the last line of the file.
    """
    is_full = F.col("commas") == full_commas
    body = (body.select("source_file", "line_no", "commas", is_full.alias("is_full"),
                        F.shiftright("line_no", BLOCK_BITS).alias("block")))
    body = spread(body, "source_file", "block")
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no")
    before = F.sum(F.col("is_full").cast("long")).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    local = body.withColumns({"local_before": F.coalesce(before, F.lit(0)), "local_prev": F.lag("is_full").over(in_block)})
    by_block = Window.partitionBy("source_file").orderBy("block")
    blocks = (body.groupBy("source_file", "block")
              .agg(F.count_if("is_full").alias("n_full"), F.max_by("is_full", "line_no").alias("last_full"),
                   F.max("line_no").alias("last_line"))
              .select("source_file", "block",
                      F.coalesce(F.sum("n_full").over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("full_offset"),
                      F.lag("last_full").over(by_block).alias("prev_block_full"),
                      F.max("last_line").over(Window.partitionBy("source_file")).alias("last_line")))
    # A full line at the head of a block may close a run of the block before.
    near = local.where(~F.col("is_full") | F.col("local_prev").isNull() | ~F.col("local_prev"))
    lines = stored(near.join(blocks, ["source_file", "block"])
                   .where(~F.col("is_full") | ~F.coalesce("local_prev", "prev_block_full", F.lit(True)))
                   .select("source_file", "line_no", "commas", "last_line", (F.col("full_offset") + F.col("local_before")).alias("run")))

    run, listed = ["source_file", "run"], F.sort_array(F.collect_list(F.struct("line_no", "commas"))).alias("lines")
    end = F.first("last_line").alias("last_line")
    long_runs = lines.groupBy(*run).count().where(F.col("count") > 1 << PIECE_BITS).select(*run)
    short, cut = lines, None
    if not long_runs.isEmpty():
        short = lines.join(long_runs, run, "left_anti")
        cut = lines.join(long_runs, run).groupBy(*run, F.shiftright("line_no", PIECE_BITS).alias("piece")).agg(listed, end)
    pieces = short.groupBy(*run).agg(listed, end).withColumn("entry", F.expr(_NO_BUFFER))
    if cut is not None:
        pieces = pieces.union(cut.join(_entered(cut, full_commas), [*run, "piece"]).select(*pieces.columns))
    states = _states("lines", "entry", _step("s", "e", full_commas), 2)
    return stored(pieces.select("source_file", "last_line", F.expr(f"inline(arrays_zip(lines.line_no, {states}.first))").alias("line_no", "first")))


def repair_lines(lines: DataFrame, fields: int = schemas.CSV_FIELDS, unfinished: str = INCOMPLETE) -> tuple[DataFrame, DataFrame]:
    """Records rebuilt from raw lines, and the rejected lines and buffers.

    A file has each line number once. A buffer that is still open behind a file's last line is rejected with
    the reason `unfinished`.

    Returns (records[source_file, line_no, record, n_lines],
             rejects[source_file, line_no, text, reason]).
    """
    full_commas = fields - 1
    lines = stored(stripped_lines(lines))  # most steps below need only the comma counts
    wide = (lines.filter(F.col("commas") > full_commas)
            .select("source_file", "line_no", "text", F.lit("too_many_fields").alias("reason")))
    body = lines.filter(F.col("commas") <= full_commas)
    buffers = _buffers(body, full_commas)

    line = ["source_file", "line_no"]
    direct = (body.filter(F.col("commas") == full_commas).join(buffers, line, "left_anti")
              .select("source_file", "line_no", F.col("text").alias("record"), F.lit(1).alias("n_lines")))
    joined = (body.join(buffers, line).groupBy("source_file", F.col("first").alias("line_no"))
              .agg(F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "").alias("text"),
                   F.count("*").cast("int").alias("n_lines"), F.sum("commas").alias("commas"),
                   (F.max("line_no") == F.first("last_line")).alias("at_end")))
    complete = F.col("commas") == full_commas
    records = direct.unionByName(joined.filter(complete).select("source_file", "line_no", F.col("text").alias("record"), "n_lines"))
    rejects = wide.unionByName(joined.filter(~complete).select(
        "source_file", "line_no", "text", F.when(F.col("at_end"), unfinished).otherwise(INCOMPLETE).alias("reason")))
    return records, rejects


def split_header(records: DataFrame, header: str = schemas.CSV_HEADER) -> tuple[DataFrame, DataFrame]:
    """Data records (each file's first record removed) and the files whose first record
    is not the expected header (as rejects with reason 'bad_header')."""
    first = records.groupBy("source_file").agg(F.min("line_no").alias("header_line"))
    tagged = records.join(first, "source_file")
    bad = (tagged.filter((F.col("line_no") == F.col("header_line")) & (F.col("record") != header))
           .select("source_file", "line_no", F.col("record").alias("text"), F.lit("bad_header").alias("reason")))
    data = tagged.filter(F.col("line_no") > F.col("header_line")).drop("header_line")
    return data, bad


def split_fields(data: DataFrame, fields: int = schemas.CSV_FIELDS, extra: list[str] | None = None, parts: Column | None = None) -> DataFrame:
    """Records split into the 11 field texts (at every comma unless `parts` has them), missing-value tokens made NULL."""
    parts = F.split(F.col("record"), ",", -1) if parts is None else parts
    names = [f"f{i}" for i in range(fields)]
    return data.select("source_file", "line_no", "record", *(extra or []),
                       *[null_token(F.get(parts, i)).alias(n) for i, n in enumerate(names)])


def _all_null(names: list[str]):
    cond = None
    for n in names:
        term = F.col(n).isNull()
        cond = term if cond is None else cond & term
    return cond


def parse_records(data: DataFrame, fields: int = schemas.CSV_FIELDS, extra: list[str] | None = None, parts: Column | None = None) -> DataFrame:
    """Typed count rows of the data records, with a `status` column.

    status is 'kept' for a typed row, 'empty' when all 11 fields are missing, and
    'bad_count' when the count is neither missing nor an integer (optionally
    with a zero fraction such as '12.0'). Dates are 'yyyy-MM-dd' or 'd/M/yyyy',
    times 'H:mm' or 'H:mm:ss'; anything else becomes NULL.
    """
    split = split_fields(data, fields, extra, parts)
    names = [f"f{i}" for i in range(fields)]
    count_txt = F.col(names[10])
    status = (F.when(count_txt.isNotNull() & parse_count(count_txt).isNull(), F.lit("bad_count"))
              .when(_all_null(names), F.lit("empty"))
              .otherwise(F.lit("kept")))
    return split.select(
        "source_file", "line_no", "record", *(extra or []),
        F.col("f0").alias("wave"), F.col("f1").alias("site_id"), parse_date(F.col("f2")).alias("date"),
        F.col("f3").alias("weather"), parse_time_s(F.col("f4")).alias("time_s"), F.col("f5").alias("day"),
        F.col("f6").alias("round"), F.col("f7").alias("direction"), F.col("f8").alias("path"),
        F.col("f9").alias("mode"), parse_count(count_txt).alias("count"),
        status.alias("status"))


def typed_records(records: DataFrame, header: str = schemas.CSV_HEADER) -> DataFrame:
    """All records of each file as from `parse_records`, read once; the status of a file's first record is 'header' or 'bad_header'."""
    first = stored(records.groupBy("source_file").agg(F.min("line_no").alias("header_line")))
    parsed = parse_records(records.join(first, "source_file"), extra=["header_line"])
    head = F.when(F.col("record") == header, "header").otherwise("bad_header")
    return parsed.withColumn("status", F.when(F.col("line_no") == F.col("header_line"), head).otherwise(F.col("status"))).drop("header_line")


def quality_profile(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per loaded file: kept, empty and duplicate records, invalid dates, missing path and count.

    Duplicates are kept records equal in all 11 parsed fields to an earlier kept
    record of the same file: per distinct row, its copies beyond the first. One
    grouped count of equal rows gives that and all other figures. Files with no
    records still get a row of zeros.
    """
    row = ["source_file", "status", *schemas.COUNT_COLUMNS]
    # Most rows occur once, so counting them before they are dealt out would only fill memory.
    per_row = (spread(parsed.filter(F.col("status").isin("kept", "empty")).select(*row), *row)
               .groupBy(*row).agg(F.count(F.lit(1)).alias("n")))
    kept, n = F.col("status") == "kept", F.col("n")
    per_file = per_row.groupBy("source_file").agg(
        F.sum(F.when(kept, n)).alias("rows_kept"),
        F.sum(F.when(F.col("status") == "empty", n)).alias("empty_rows"),
        F.sum(F.when(kept, n - 1)).alias("duplicate_rows"),
        F.sum(F.when(kept & F.col("date").isNull(), n)).alias("invalid_dates"),
        F.sum(F.when(kept & F.col("path").isNull(), n)).alias("missing_path"),
        F.sum(F.when(kept & F.col("count").isNull(), n)).alias("missing_count"))
    cols = ["rows_kept", "empty_rows", "duplicate_rows", "invalid_dates", "missing_path", "missing_count"]
    return (files.select("source_file").distinct()
            .join(per_file, "source_file", "left")
            .select("source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def file_headers(lines: DataFrame, header: str = schemas.CSV_HEADER) -> DataFrame:
    """Each file's first physical line, stripped, checked against the expected header."""
    first = lines.groupBy("source_file").agg(F.min_by("line", "line_no").alias("line"))
    text = strip_line("line")
    return first.select(
        "source_file", text.alias("header"),
        (comma_count(text) + 1).alias("n_fields"),
        (text == header).alias("ok"),
        F.regexp_replace(text, "[^A-Za-z0-9,]", "_").alias("sanitized"))
