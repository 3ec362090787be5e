"""Raw trade tables: required fields, header normalisation and reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.text import MISSING_MARKERS, unmark

# The seven fields every trade export must carry, in report order.
TRADE_FIELDS = ("timestamp", "user_id", "client_type", "symbol", "side", "quantity", "price")


class MissingColumnsError(ValueError):
    """Raised before any row is read when required trade fields are absent."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"required trade columns are absent: {', '.join(self.missing)}")


def normalized_name(name: str) -> str:
    """Header spelling used for lookups: trimmed of white space and lower-cased."""
    return name.strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed, lower-cased spelling.

    Fails instead of choosing when two names become equal. Values are
    untouched; only the schema changes, so this costs nothing at run time.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(
                f"columns {seen[name]!r} and {original!r} both normalise to {name!r}"
            )
        seen[name] = original
    return df.toDF(*names)


def missing_columns(columns, required=TRADE_FIELDS) -> list[str]:
    """Required fields absent from ``columns`` after header normalisation."""
    present = {normalized_name(c) for c in columns}
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required=TRADE_FIELDS) -> DataFrame:
    """Normalise headers and fail early, listing every absent required field."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return normalize_headers(df)


def unmark_fields(df: DataFrame, fields=TRADE_FIELDS, markers=MISSING_MARKERS) -> DataFrame:
    """Replace missing markers with NULL in the given text fields."""
    return df.withColumns({f: unmark(f, markers) for f in fields})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_trade_rows(spark: SparkSession, folder: str, name: str = "trade_rows") -> DataFrame:
    """Landed trade lines with normalised headers, required fields checked."""
    return require_columns(read_table(spark, folder, name))


def raw_trades(df: DataFrame, keep=("row_id",)) -> DataFrame:
    """The raw view used by reports: kept id columns plus the seven trade
    fields as text, missing markers as NULL."""
    df = require_columns(df)
    ids = [c for c in keep if c in df.columns]
    return unmark_fields(df.select(*ids, *TRADE_FIELDS))
