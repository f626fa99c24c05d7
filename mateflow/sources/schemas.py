"""Declared schemas of the farm tables and of the tables the jobs derive.

Every scan uses one of these: nothing is inferred, so a file with a drifted column type fails at read
time instead of silently changing a report. Text bounds and money ranges are business rules, checked by
the quality jobs rather than by the storage format.
"""

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "lots": _struct(("lot_id", _L), ("lot_name", _S), ("hectares", T.DecimalType(10, 2)),
                    ("location", _S), ("planted_on", _D)),
    "workers": _struct(("worker_id", _L), ("full_name", _S), ("role", _S), ("started_on", _D),
                       ("status", _S)),
    "buyers": _struct(("buyer_id", _L), ("buyer_name", _S)),
    "harvests": _struct(("harvest_id", _L), ("lot_id", _L), ("worker_id", _L), ("harvested_on", _D),
                        ("kilos", _I), ("recorded_at", _TS)),
    "deliveries": _struct(("delivery_id", _L), ("harvest_id", _L), ("delivered_on", _D),
                          ("kilos_delivered", _I)),
    "sale_records": _struct(("sale_id", _L), ("delivery_id", _L), ("buyer_id", _L), ("sold_on", _D),
                            ("amount", T.DecimalType(12, 2)), ("payment_method", _S),
                            ("recorded_at", _TS)),
    "sale_audit": _struct(("log_id", _L), ("sale_id", _L), ("action", _S), ("actor", _S),
                          ("logged_at", _TS)),
    "tasks": _struct(("task_id", _L), ("lot_id", _L), ("worker_id", _L), ("description", _S),
                     ("done_on", _D)),
    "incoming_harvests": _struct(("line_id", _L), ("batch_no", _L), ("lot_id", _L), ("worker_id", _L),
                                 ("harvested_on", _D), ("kilos", _I), ("received_at", _TS)),
    "incoming_deliveries": _struct(("note_id", _L), ("harvest_id", _L), ("delivered_on", _D), ("kilos_delivered", _I),
                                   ("received_at", _TS)),
    "incoming_sales": _struct(("line_id", _L), ("note_id", _L), ("buyer_id", _L), ("sold_on", _D), ("amount", T.DecimalType(12, 2)),
                              ("payment_method", _S), ("received_at", _TS)),
    # Derived tables.
    "sales": _struct(("sale_id", _L), ("delivery_id", _L), ("buyer_id", _L), ("sold_on", _D),
                     ("amount", T.DecimalType(10, 2)), ("payment_method", _S), ("recorded_at", _TS)),
    "yield_facts": _struct(("fact_id", _L), ("lot_id", _L), ("buyer_id", _L), ("worker_id", _L),
                           ("processed_on", _D), ("total_kilos", _L),
                           ("total_amount", T.DecimalType(22, 2)),
                           ("yield_per_hectare", T.DecimalType(10, 2))),
    "harvest_loads": _struct(("harvest_id", _L), ("line_id", _L), ("lot_id", _L), ("worker_id", _L),
                             ("harvested_on", _D), ("kilos", _I), ("recorded_at", _TS)),
    "delivery_loads": _struct(("delivery_id", _L), ("note_id", _L), ("harvest_id", _L), ("delivered_on", _D), ("kilos_delivered", _I)),
    "sale_loads": _struct(("sale_id", _L), ("line_id", _L), ("delivery_id", _L), ("buyer_id", _L), ("sold_on", _D),
                          ("amount", T.DecimalType(10, 2)), ("payment_method", _S), ("recorded_at", _TS)),
}

# The primary key of every source table is its first column.
TABLE_KEYS: dict[str, str] = {
    "lots": "lot_id", "workers": "worker_id", "buyers": "buyer_id", "harvests": "harvest_id",
    "deliveries": "delivery_id", "sale_records": "sale_id", "sale_audit": "log_id",
    "tasks": "task_id", "incoming_harvests": "line_id",
}

# Declared foreign keys: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("harvests", "lot_id", "lots"),
    ("harvests", "worker_id", "workers"),
    ("deliveries", "harvest_id", "harvests"),
    ("sale_records", "delivery_id", "deliveries"),
    ("sale_records", "buyer_id", "buyers"),
    ("tasks", "lot_id", "lots"),
    ("tasks", "worker_id", "workers"),
    ("incoming_harvests", "lot_id", "lots"),
    ("incoming_harvests", "worker_id", "workers"),
]

# Declared text lengths in characters (business column widths of the original model).
TEXT_BOUNDS: list[tuple[str, str, int]] = [
    ("lots", "lot_name", 30),
    ("lots", "location", 50),
    ("workers", "full_name", 50),
    ("workers", "status", 20),
    ("buyers", "buyer_name", 70),
    ("sale_records", "payment_method", 50),
    ("tasks", "description", 50),
]

# Money is DECIMAL(10,2) in the business model: this is its whole range.
AMOUNT_MIN = "-99999999.99"
AMOUNT_MAX = "99999999.99"

# The four worker roles, in their declared spelling.
ALLOWED_ROLES = ["Capataz", "Cosechero", "Administrativo", "Encargado"]
