"""Quality checks on landed lines: quarantine, contract rules and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.functions.parsing import is_json_object
from holdlake.sources.bronze import PATH_DATE_SQL, object_lines_sql, position_lines, with_folder

# Declared position contract: required fields, in the order violations are listed.
CONTRACT_RULES = ["instrument", "instrument.ticker", "instrument.isin", "createdAt", "quantity"]

# Fields a position line is expected to carry (dotted paths).
EXPECTED_FIELDS = [
    "instrument",
    "instrument.ticker",
    "instrument.name",
    "instrument.isin",
    "instrument.currency",
    "createdAt",
    "quantity",
    "quantityAvailableForTrading",
    "quantityInPies",
    "currentPrice",
    "averagePricePaid",
    "walletImpact",
    "walletImpact.currency",
    "walletImpact.totalCost",
    "walletImpact.currentValue",
    "walletImpact.unrealizedProfitLoss",
    "walletImpact.fxImpact",
    "ingested_timestamp",
    "ingested_date",
]

ISO_OFFSET_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)$"


def quarantine_reasons(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Lines that cannot be loaded, with ``bad_path`` or ``not_json`` as the reason."""
    dated = with_folder(lines, root)
    reason = F.when(F.col("folder_date").isNull(), F.lit("bad_path")).when(
        ~is_json_object(F.col("line")), F.lit("not_json")
    )
    return dated.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _variant_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` of a parsed line (NULL when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, "$." + path, "variant"))


def contract_violations(line: Column) -> Column:
    """Array of the contract rules a landed position line breaks (``['line']`` if not an object)."""
    v = F.try_parse_json(line)
    is_obj = is_json_object(line)

    def present(path: str) -> Column:
        return F.try_variant_get(v, "$." + path, "variant").isNotNull()

    def is_string(path: str) -> Column:
        return _variant_type(v, path) == "STRING"

    instrument_ok = F.coalesce(_variant_type(v, "instrument").startswith("OBJECT"), F.lit(False))
    created = F.try_variant_get(v, "$.createdAt", "string")
    quantity_type = _variant_type(v, "quantity")
    checks = [
        ("instrument", instrument_ok),
        ("instrument.ticker", F.coalesce(present("instrument.ticker") & is_string("instrument.ticker"), F.lit(False))),
        ("instrument.isin", F.coalesce(present("instrument.isin") & is_string("instrument.isin"), F.lit(False))),
        (
            "createdAt",
            F.coalesce(is_string("createdAt") & created.rlike(ISO_OFFSET_DATETIME) & F.try_to_timestamp(created).isNotNull(), F.lit(False)),
        ),
        (
            "quantity",
            F.coalesce(
                quantity_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                | quantity_type.startswith("DECIMAL"),
                F.lit(False),
            ),
        ),
    ]
    broken = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull())
    return F.when(is_obj, broken).otherwise(F.array(F.lit("line")))


def contract_check(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Rules each position line breaks, in rule order; ``line`` when it is not an object."""
    pos = position_lines(lines, None, root)
    return pos.select("line_id", contract_violations(F.col("line")).alias("violations")).withColumn(
        "valid", F.size("violations") == 0
    )


def split_by_contract(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opt-in split of checked lines into (valid, rejected)."""
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))


def schema_drift_report(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Per landing day, counts of position lines missing expected fields or carrying unknown ones."""
    pos = position_lines(lines, None, root).where(is_json_object(F.col("line")))
    line = F.col("line")
    top = F.json_object_keys(line)
    inst = F.json_object_keys(F.get_json_object(line, "$.instrument"))
    wallet = F.json_object_keys(F.get_json_object(line, "$.walletImpact"))
    top_expected = [f for f in EXPECTED_FIELDS if "." not in f]
    nested_expected = {
        p: [f.split(".", 1)[1] for f in EXPECTED_FIELDS if f.startswith(p + ".")]
        for p in ("instrument", "walletImpact")
    }

    def absent(path: str) -> Column:
        if "." not in path:
            return ~F.array_contains(top, path)
        parent, child = path.split(".", 1)
        keys = inst if parent == "instrument" else wallet
        return F.coalesce(~F.array_contains(keys, child), F.lit(True))

    missing = F.filter(
        F.array(*[F.when(absent(p), F.lit(p)) for p in EXPECTED_FIELDS]), lambda x: x.isNotNull()
    )
    unknown_top = F.transform(
        F.array_except(top, F.array(*[F.lit(f) for f in top_expected])), lambda k: k
    )
    unknown_inst = F.transform(
        F.array_except(F.coalesce(inst, F.array().cast("array<string>")), F.array(*[F.lit(f) for f in nested_expected["instrument"]])),
        lambda k: F.concat(F.lit("instrument."), k),
    )
    unknown_wallet = F.transform(
        F.array_except(F.coalesce(wallet, F.array().cast("array<string>")), F.array(*[F.lit(f) for f in nested_expected["walletImpact"]])),
        lambda k: F.concat(F.lit("walletImpact."), k),
    )
    findings = F.concat(
        F.transform(missing, lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))),
        F.transform(
            F.concat(unknown_top, unknown_inst, unknown_wallet),
            lambda f: F.struct(f.alias("field"), F.lit("unknown").alias("kind")),
        ),
    )
    # array_except removes duplicates, so each line counts once per field.
    per_line = pos.select("folder_date", F.explode(findings).alias("f"))
    return per_line.groupBy("folder_date", "f.field", "f.kind").agg(F.count(F.lit(1)).alias("lines"))


def _missing_sql(path: str) -> str:
    if "." not in path:
        return f"NOT coalesce(list_contains(json_keys(line), '{path}'), false)"
    parent, child = path.split(".", 1)
    return f"NOT coalesce(list_contains(json_keys(line, '$.{parent}'), '{child}'), false)"


def _unknown_sql(parent: str | None) -> str:
    if parent is None:
        expected = ", ".join(f"'{f}'" for f in EXPECTED_FIELDS if "." not in f)
        keys, prefix, guard = "json_keys(line)", "''", "true"
    else:
        expected = ", ".join(f"'{f.split('.', 1)[1]}'" for f in EXPECTED_FIELDS if f.startswith(parent + "."))
        keys, prefix, guard = f"json_keys(line, '$.{parent}')", f"'{parent}.'", f"json_type(line, '$.{parent}') = 'OBJECT'"
    return (
        f"SELECT folder_date, {prefix} || k AS field, 'unknown' AS kind FROM "
        f"(SELECT folder_date, unnest({keys}) AS k FROM o WHERE {guard}) WHERE k NOT IN ({expected})"
    )


def _drift_sql() -> str:
    parts = [
        f"SELECT folder_date, '{p}' AS field, 'missing' AS kind FROM o WHERE {_missing_sql(p)}" for p in EXPECTED_FIELDS
    ]
    parts += [_unknown_sql(None), _unknown_sql("instrument"), _unknown_sql("walletImpact")]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH o AS ({object_lines_sql()}),
f AS ({union})
SELECT folder_date, field, kind, count(*) AS lines FROM f GROUP BY folder_date, field, kind
"""


def _contract_sql() -> str:
    number_types = "('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"
    rules = f"""list_filter([
      CASE WHEN coalesce(json_type(line, '$.instrument'), '') <> 'OBJECT' THEN 'instrument' END,
      CASE WHEN coalesce(json_type(line, '$.instrument.ticker'), '') <> 'VARCHAR' THEN 'instrument.ticker' END,
      CASE WHEN coalesce(json_type(line, '$.instrument.isin'), '') <> 'VARCHAR' THEN 'instrument.isin' END,
      CASE WHEN NOT coalesce(json_type(line, '$.createdAt') = 'VARCHAR'
        AND regexp_matches(json_extract_string(line, '$.createdAt'), '{ISO_OFFSET_DATETIME}')
        AND try_strptime(json_extract_string(line, '$.createdAt'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) IS NOT NULL, false)
        THEN 'createdAt' END,
      CASE WHEN coalesce(json_type(line, '$.quantity'), '') NOT IN {number_types} THEN 'quantity' END
    ], lambda x: x IS NOT NULL)"""
    return f"""
WITH l AS (
  SELECT line_id, obj, CASE WHEN obj THEN raw END AS line FROM (
    SELECT b.line_id, b.line AS raw,
      CASE WHEN json_valid(b.line) THEN json_type(b.line) = 'OBJECT' ELSE false END AS obj
    FROM bronze_lines b JOIN ({PATH_DATE_SQL}) p ON b.line_id = p.line_id WHERE p.dataset = 'positions'
  )
),
v AS (SELECT line_id, CASE WHEN obj THEN {rules} ELSE ['line'] END AS violations FROM l)
SELECT line_id, violations, len(violations) = 0 AS valid FROM v
"""


# DuckDB formulations used as independent checks.
SCHEMA_DRIFT_REPORT_SQL = _drift_sql()
CONTRACT_CHECK_SQL = _contract_sql()
