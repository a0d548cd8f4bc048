"""The registry's tables: raw feed schemas, declared rules and the Parquet reader.

Raw feeds arrive before any repair, so every column is nullable and dates are text.
The declared rules (widths, small integer types, required columns, keys and
references) are plain data here; checks and intakes take them as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_TABLES = (
    "incident",
    "leader",
    "field_agent",
    "equipment_type",
    "equipment",
    "agent_equipment",
    "operation_finished",
    "operation_ongoing",
    "report",
)
FEED_TABLES = REGISTRY_TABLES + ("report_followup", "observation")

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_OPERATION_COLS = (
    ("code_name", _S),
    ("op_type", _S),
    ("start_date", _S),
    ("end_date", _S),
    ("incident_name", _S),
    ("success", _I),
    ("leader_code", _S),
    ("leader_nr", _I),
    ("equipment_name", _S),
    ("equipment_nr", _I),
    ("agent_code", _S),
    ("agent_nr", _I),
    ("entered_at", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "incident": _schema(("name", _S), ("nr", _L), ("place", _S), ("entered_by", _S), ("entered_at", _TS)),
    "leader": _schema(
        ("code", _S), ("nr", _I), ("salary", _I), ("first_name", _S), ("last_name", _S),
        ("successes", _I), ("operations", _I), ("success_share", T.DecimalType(3, 2)),
    ),
    "field_agent": _schema(
        ("code", _S), ("nr", _I), ("salary", _I), ("first_name", _S), ("last_name", _S),
        ("competence", _S), ("speciality", _S),
    ),
    "equipment_type": _schema(("type_code", _I), ("ordinal", _I), ("type_name", _S)),
    "equipment": _schema(("name", _S), ("nr", _I), ("description", _S), ("type_code", _I), ("ordinal", _I)),
    "agent_equipment": _schema(("equipment_name", _S), ("equipment_nr", _I), ("agent_code", _S), ("agent_nr", _I)),
    "operation_finished": _schema(*_OPERATION_COLS),
    "operation_ongoing": _schema(*[c for c in _OPERATION_COLS if c[0] != "success"]),
    "report": _schema(
        ("report_date", _S), ("title", _S), ("n_lines", _I), ("comment", _S),
        ("agent_code", _S), ("agent_nr", _I), ("leader_code", _S), ("leader_nr", _I),
        ("incident_name", _S), ("report_type", _S), ("body", _S), ("entered_at", _TS),
    ),
    "report_followup": _schema(
        ("report_date", _S), ("title", _S), ("followup_at", _TS), ("author_code", _S),
        ("author_nr", _I), ("note", _S),
    ),
    "observation": _schema(("incident_name", _S), ("observed_at", _TS), ("grade", _I), ("observer", _S)),
}


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one registry table."""

    widths: dict[str, int] = field(default_factory=dict)
    tinyint: tuple[str, ...] = ()
    smallint: tuple[str, ...] = ()
    date_text: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


_OP_WIDTHS = {
    "code_name": 3, "op_type": 40, "incident_name": 30, "leader_code": 1,
    "equipment_name": 20, "agent_code": 1,
}
_OP_KEY = (
    "code_name", "op_type", "start_date", "incident_name",
    "equipment_name", "equipment_nr", "agent_code", "agent_nr",
)

# Widths and integer types as the registry declares them (string(n), tinyint, smallint).
RULES: dict[str, TableRules] = {
    "incident": TableRules(
        widths={"name": 30, "place": 30}, required=("name", "nr", "place"), key=("name",)
    ),
    "leader": TableRules(
        widths={"code": 1, "first_name": 25, "last_name": 25}, tinyint=("nr",),
        required=("code", "nr"), key=("code", "nr"),
    ),
    "field_agent": TableRules(
        widths={"code": 1, "first_name": 25, "last_name": 25, "competence": 30, "speciality": 30},
        tinyint=("nr",), required=("code", "nr", "competence", "speciality"), key=("code", "nr"),
    ),
    "equipment_type": TableRules(
        widths={"type_name": 20}, tinyint=("ordinal",), smallint=("type_code",),
        required=("type_code", "ordinal"), key=("type_code", "ordinal"),
    ),
    "equipment": TableRules(
        widths={"name": 20, "description": 30}, tinyint=("ordinal",), smallint=("nr", "type_code"),
        required=("name", "nr"), key=("name", "nr"),
    ),
    "agent_equipment": TableRules(
        widths={"equipment_name": 20, "agent_code": 1}, tinyint=("agent_nr",), smallint=("equipment_nr",),
        required=("equipment_name", "equipment_nr", "agent_code", "agent_nr"),
        key=("equipment_name", "equipment_nr", "agent_code", "agent_nr"),
    ),
    "operation_finished": TableRules(
        widths=_OP_WIDTHS, tinyint=("success", "leader_nr", "agent_nr"), smallint=("equipment_nr",),
        date_text=("start_date", "end_date"), required=_OP_KEY, key=_OP_KEY,
    ),
    "operation_ongoing": TableRules(
        widths=_OP_WIDTHS, tinyint=("leader_nr", "agent_nr"), smallint=("equipment_nr",),
        date_text=("start_date", "end_date"), required=_OP_KEY, key=_OP_KEY,
    ),
    "report": TableRules(
        widths={
            "title": 30, "comment": 25, "agent_code": 1, "leader_code": 1, "incident_name": 30,
        },
        tinyint=("agent_nr", "leader_nr"), date_text=("report_date",),
        required=("report_date", "title"), key=("report_date", "title"),
    ),
}

OPERATION_KEY = _OP_KEY
OPERATION_IDENTITY = ("code_name", "op_type", "start_date", "incident_name")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema (no schema inference or merging)."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the feeds of one source folder: ``Tables(spark, d).leader``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
