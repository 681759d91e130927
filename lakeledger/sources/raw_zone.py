"""Read the landing zone: JSON Lines files and their CSV copies.

The landing zone is available either as files (``read_*_files``) or as a
table of text lines (``file_path, line_no, line, landed_at``), one row per
line of each delivered file.  A path can be delivered again with corrected
content; only its newest delivery is current.  Parsing runs on the
executors with ``from_json`` / ``from_csv``: no Python, no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions import blank_line, folder_part
from lakeledger.schema import PROCESSED_COLUMNS, RAW_SALE_SCHEMA, SALE_FIELDS

CORRUPT_COLUMN = "corrupt_record"

# Fields read from the JSON payload, all as text: numbers sometimes arrive
# quoted or with a decimal point, and a field that doesn't fit its type must
# not cost the record.  The folder supplies the date parts, so the payload's
# own year, month and day are not read.
_PAYLOAD_FIELDS = [name for name in SALE_FIELDS if name not in ("year", "month", "day")]
JSON_LINE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in (*_PAYLOAD_FIELDS, "channel", CORRUPT_COLUMN)])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

# Standard CSV quoting: double quotes, doubled inside a value; spaces kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}
# One field with the comma before it; a quoted one may hold commas and doubled quotes.
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'

OUTPUT_SALE_TYPES = {f.name: f.dataType.simpleString() for f in RAW_SALE_SCHEMA.fields}


def folder_of(path: Column | str) -> Column:
    """The path up to and including its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*/)", 1)


def current_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each path's newest delivery, with that delivery's first line as ``first_line``.

    A delivery starts at a ``line_no = 1`` row; the newest is the one whose
    first line landed last.  The per-path start is an aggregate (one row per
    file) joined back on ``file_path``: adaptive execution broadcasts it when
    small and splits skewed partitions of very large files otherwise.
    """
    starts = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_path")
        .agg(F.max_by("line", "landed_at").alias("first_line"), F.max("landed_at").alias("delivery_start"))
    )
    return lines.join(starts, "file_path").filter(F.col("landed_at") >= F.col("delivery_start"))


def sale_field(name: str, text: Column) -> Column:
    """The sale field ``name`` from its text; what doesn't fit its type is NULL.  Whole numbers may have decimal zeros."""
    kind = OUTPUT_SALE_TYPES[name]
    if kind == "int":
        number = text.try_cast("double")
        return F.when(number == F.floor(number), number).try_cast("int")
    return text.try_cast(kind)


def json_object(line: Column, names: list[str]) -> Column:
    """The fields ``names`` of a line's JSON object, as text; NULL if the line is not one complete object.

    Read as an array, a line with two objects or with text after the first
    shows itself.
    """
    fields = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in names]))
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), fields, {"mode": "PERMISSIVE"})
    # Named twice, the parsed array would be parsed twice: a line's text is most of the work.
    only = F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, F.get(objects, F.lit(0))))
    return F.when(F.regexp_like(line, F.lit(r"(?s)^\s*\{.*\}\s*$")), F.get(only, F.lit(0)))


def parse_json_lines(lines: DataFrame, extra: list[str] | None = None, spellings: dict[str, list[str]] | None = None) -> DataFrame:
    """Parse JSON Lines text rows (blank lines already removed) into raw sale records.

    A line that is not one complete JSON object yields NULL sale fields and
    its exact text in ``corrupt_record``.  Keys other than the sale fields are
    ignored, except those in ``extra`` (``channel`` by default), which are text.
    ``spellings`` names further keys whose values count where a field is NULL.
    """

    def text(name: str) -> Column:
        others = [F.get_json_object("line", f"$['{key}']") for key in (spellings or {}).get(name, [])]
        return F.coalesce(F.col(f"j.`{name}`"), *[F.when(F.col("j").isNotNull(), other) for other in others])

    extra = ["channel"] if extra is None else extra
    rows = lines.select("*", json_object(F.col("line"), [*_PAYLOAD_FIELDS, *extra]).alias("j"))
    dated = ("year", "month", "day")
    return rows.select(
        *[(folder_part("file_path", n) if n in dated else sale_field(n, text(n))).alias(n) for n in SALE_FIELDS],
        *[text(name).alias(name) for name in extra],
        F.when(F.col("j").isNull(), F.col("line")).alias(CORRUPT_COLUMN),
        F.col("file_path").alias("source_path"),
        *[c for c in lines.columns if c in ("line_no", "landed_at")],
    )


def current_json_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of the current delivery of every ``.json`` path."""
    json_lines = lines.filter(F.col("file_path").endswith(".json"))
    return current_deliveries(json_lines).filter(~blank_line("line"))


def read_raw_json(lines: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Raw sale records from the current JSON files of a landing-zone line table.

    CSV copies are never read, so no sale is read twice.  ``current`` may
    pass lines already reduced to their current deliveries.
    """
    if current is None:
        cur = current_json_lines(lines)
    else:
        cur = current.filter(F.col("file_path").endswith(".json") & ~blank_line("line"))
    recs = parse_json_lines(cur)
    return recs.select(*SALE_FIELDS, "channel", CORRUPT_COLUMN, "source_path")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Current JSON lines that are not one complete JSON object, with their exact text."""
    recs = parse_json_lines(current_json_lines(lines).select("file_path", "line_no", "line", "landed_at"))
    return (
        recs.filter(F.col(CORRUPT_COLUMN).isNotNull())
        .select(
            F.col("source_path").alias("file_path"),
            "line_no",
            F.col(CORRUPT_COLUMN).alias("line"),
            "landed_at",
        )
        .orderBy("file_path", "line_no")
    )


def csv_fields(text: Column) -> Column:
    """All fields of a CSV line, however many: an empty one is NULL, a quoted one is unquoted."""

    def plain(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inside).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1), plain)


def read_raw_csv(lines: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Raw sale records from the current CSV copies of a landing-zone line table.

    Each file's first line is its header (a leading byte-order mark is
    ignored); fields are matched to columns by header name, so files with and
    without the later ``channel`` column read alike.  Values that do not fit
    a column's type become NULL.  ``current`` may pass lines already
    reduced to their current deliveries.
    """
    if current is None:
        csv_lines = current_deliveries(lines.filter(F.col("file_path").endswith(".csv")))
    else:
        csv_lines = current.filter(F.col("file_path").endswith(".csv"))
    header = csv_fields(F.regexp_replace(F.col("first_line"), "^\ufeff", ""))
    data = csv_lines.filter((F.col("line_no") > 1) & ~blank_line("line")).select(
        "file_path", header.alias("header"), csv_fields(F.col("line")).alias("fields")
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), name).cast("int")
        return F.when(pos > 0, F.get(F.col("fields"), pos - 1))

    cols = []
    for name in SALE_FIELDS:
        if name in ("year", "month", "day"):
            cols.append(folder_part("file_path", name).alias(name))
        else:
            cols.append(sale_field(name, field(name)).alias(name))
    return data.select(*cols, field("channel").alias("channel"), F.col("file_path").alias("source_path"))


def observed_json_keys(lines: DataFrame) -> list[str]:
    """Every top-level key seen in any JSON record, of replaced deliveries too (a small, bounded set)."""
    keys = lines.filter(F.col("file_path").endswith(".json")).select(F.explode(F.json_object_keys("line")).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect() if r["k"] is not None)


def evolve_schema(lines: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """All current JSON records under the union of every field ever seen.

    The thirteen sale fields keep their types; every other key becomes a
    text column, so records from files older than a field read it as NULL,
    and no column is dropped when later files stop sending it.  Keys that
    differ only in case share the column of the first in code point order, or
    of the sale field, which takes the first value that is not NULL.  The key
    set is inferred from all deliveries unless given.
    """
    columns = {name.lower(): name for name in SALE_FIELDS}
    spellings: dict[str, list[str]] = {}
    for key in observed_json_keys(lines) if extra_keys is None else extra_keys:
        name = columns.setdefault(key.lower(), key)
        if key != name:
            spellings.setdefault(name, []).append(key)
    extra = [name for name in columns.values() if name not in SALE_FIELDS]
    parsed = parse_json_lines(current_json_lines(lines), extra, spellings)
    return parsed.select(*SALE_FIELDS, *[F.col(f"`{k}`") for k in extra])


def raw_zone_file_stats(lines: DataFrame) -> DataFrame:
    """Per day folder: JSON and CSV files, deliveries, rewritten files and current lines."""
    per_path = lines.groupBy("file_path").agg(F.count_if(F.col("line_no") == 1).alias("deliveries"))
    current = current_deliveries(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("current_lines"))
    paths = per_path.join(current, "file_path", "left")
    return (
        paths.groupBy(folder_of("file_path").alias("folder"))
        .agg(
            F.count_if(F.col("file_path").endswith(".json")).alias("json_files"),
            F.count_if(F.col("file_path").endswith(".csv")).alias("csv_files"),
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.count_if(F.col("deliveries") > 1).alias("rewritten_files"),
            F.coalesce(F.sum("current_lines"), F.lit(0)).cast("bigint").alias("current_lines"),
        )
        .orderBy("folder")
    )


def json_csv_reconciliation(lines: DataFrame) -> DataFrame:
    """File pairs whose JSON file and CSV copy disagree, compared as multisets of records.

    Records are compared on the thirteen sale fields with NULL equal to NULL:
    each side is counted per (pair, record) and the two counts are joined on
    a null-safe key, so only per-record counts move through the shuffle.
    """
    key_cols = SALE_FIELDS

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(
                folder_of("source_path").alias("folder"),
                F.regexp_extract("source_path", r"([^/]*)\.[^./]*$", 1).alias("file_stem"),
                F.struct(*[F.col(c) for c in key_cols]).alias("rec"),
                F.col(CORRUPT_COLUMN).alias("bad") if CORRUPT_COLUMN in df.columns else F.lit(None).alias("bad"),
            )
            .groupBy("folder", "file_stem", "rec", "bad")
            .agg(F.count(F.lit(1)).alias(name))
        )

    current = current_deliveries(lines)
    js = side(read_raw_json(lines, current), "n_json")
    cs = side(read_raw_csv(lines, current), "n_csv").drop("bad")
    # A malformed JSON line never matches a CSV record.
    js_ok = js.filter(F.col("bad").isNull()).drop("bad")
    js_bad = js.filter(F.col("bad").isNotNull()).drop("bad")
    cond = (
        (js_ok["folder"] == cs["folder"])
        & (js_ok["file_stem"] == cs["file_stem"])
        & js_ok["rec"].eqNullSafe(cs["rec"])
    )
    joined = js_ok.join(cs, cond, "full_outer").select(
        F.coalesce(js_ok["folder"], cs["folder"]).alias("folder"),
        F.coalesce(js_ok["file_stem"], cs["file_stem"]).alias("file_stem"),
        F.coalesce(js_ok["n_json"], F.lit(0)).alias("n_json"),
        F.coalesce(cs["n_csv"], F.lit(0)).alias("n_csv"),
    )
    bad_rows = js_bad.select("folder", "file_stem", "n_json", F.lit(0).cast("bigint").alias("n_csv"))
    both = joined.unionByName(bad_rows)
    matched = F.least("n_json", "n_csv")
    per_pair = both.groupBy("folder", "file_stem").agg(
        F.sum("n_json").cast("bigint").alias("json_records"),
        F.sum("n_csv").cast("bigint").alias("csv_records"),
        F.sum(matched).cast("bigint").alias("matched"),
        F.sum(F.col("n_json") - matched).cast("bigint").alias("json_only"),
        F.sum(F.col("n_csv") - matched).cast("bigint").alias("csv_only"),
    )
    return per_pair.filter((F.col("json_only") > 0) | (F.col("csv_only") > 0)).orderBy("folder", "file_stem")


def read_raw_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False) -> DataFrame:
    """Read JSON Lines files under ``path`` (only ``*.json``), keeping malformed lines' text.

    Day folders named ``year=/month=/day=`` become partition columns.  With
    no schema the columns are inferred from the files.
    """
    reader = spark.read.option("pathGlobFilter", "*.json").options(**JSON_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_raw_csv_files(spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False) -> DataFrame:
    """Read CSV files with a header under ``path`` (only ``*.csv``)."""
    reader = spark.read.option("pathGlobFilter", "*.csv").option("header", "true").options(**CSV_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_processed(spark: SparkSession, path: str, view: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Scan a processed zone; filters on year/month/day prune folders.

    A zone that may be empty needs its ``schema``.

    With ``view`` the scan is also registered as a temporary view for SQL.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    df = df.select(*[c for c in PROCESSED_COLUMNS if c in df.columns], *[c for c in df.columns if c not in PROCESSED_COLUMNS])
    if view:
        df.createOrReplaceTempView(view)
    return df
