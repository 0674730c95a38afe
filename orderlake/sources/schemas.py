"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails loudly instead of changing results. Money and quantities
are ``decimal(19,6)``; times carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


ORDER_COLUMNS = (
    ("OrderID", T.LongType(), False),
    ("CustomerID", T.LongType(), True),
    ("SalesRepID", T.LongType(), True),
    ("OrderDate", TS, True),
    ("PromisedDeliveryDate", TS, True),
    ("ActualDeliveryDate", TS, True),
    ("OrderStatus", T.StringType(), True),
    ("TotalAmount", MONEY, True),
)
ORDER_PAYLOAD = [n for n, _, _ in ORDER_COLUMNS if n != "OrderID"]

SALES_ORDERS = _schema(*ORDER_COLUMNS)

ORDER_DETAILS = _schema(
    ("OrderID", T.LongType(), True),
    ("ProductID", T.LongType(), True),
    ("Quantity", MONEY, True),
    ("UnitPrice", MONEY, True),
    ("LineTotal", MONEY, True),
)

CUSTOMERS = _schema(("CustomerID", T.LongType(), False), ("CustomerName", T.StringType(), True))

SALES_REPS = _schema(("SalesRepID", T.LongType(), False), ("SalesRepName", T.StringType(), True))

PRODUCTS = _schema(
    ("ProductID", T.LongType(), False),
    ("ProductName", T.StringType(), True),
    ("Category", T.StringType(), True),
)

SOURCE_HEADERS = _schema(
    ("DocEntry", T.LongType(), True),
    ("DocNum", T.LongType(), True),
    ("CardCode", T.StringType(), True),
    ("CardName", T.StringType(), True),
    ("DocDate", TS, True),
    ("DocDueDate", TS, True),
    ("DocTotal", MONEY, True),
    ("DocStatus", T.StringType(), True),
)

SOURCE_LINES = _schema(
    ("DocEntry", T.LongType(), True),
    ("LineNum", T.IntegerType(), True),
    ("ItemCode", T.StringType(), True),
    ("Dscription", T.StringType(), True),
    ("Quantity", MONEY, True),
    ("Price", MONEY, True),
    ("LineTotal", MONEY, True),
)

ORDER_CHANGES = _schema(
    ("seq", T.LongType(), False),
    ("ts", TS, False),
    ("op", T.StringType(), False),
    *ORDER_COLUMNS,
)

ACCESS_AUDIT = _schema(
    ("AuditID", T.LongType(), False),
    ("Username", T.StringType(), True),
    ("DatabaseName", T.StringType(), True),
    ("SchemaName", T.StringType(), True),
    ("ObjectName", T.StringType(), True),
    ("Action", T.StringType(), True),
    ("Timestamp", TS, True),
    ("IPAddress", T.StringType(), True),
    ("ApplicationName", T.StringType(), True),
)

ROLE_MEMBERS = _schema(("Username", T.StringType(), False), ("RoleName", T.StringType(), False))

PERMISSION_GRANTS = _schema(
    ("RoleName", T.StringType(), False),
    ("Effect", T.StringType(), False),
    ("Action", T.StringType(), False),
    ("SchemaName", T.StringType(), False),
    ("ObjectName", T.StringType(), True),
)

DB_OBJECTS = _schema(("SchemaName", T.StringType(), False), ("ObjectName", T.StringType(), False))

# Tables written by the loads. String lengths of the staging DDL are kept as
# documentation; Parquet files store them as plain strings.
STAGED_HEADERS = _schema(
    ("DocEntry", T.LongType(), False),
    ("DocNum", T.LongType(), True),
    ("CardCode", T.StringType(), True),
    ("CardName", T.StringType(), True),
    ("DocDate", TS, True),
    ("DocDueDate", TS, True),
    ("DocTotal", MONEY, True),
    ("DocStatus", T.StringType(), True),
    ("ExtractedDate", TS, True),
)

STAGED_LINES = _schema(
    ("DocEntry", T.LongType(), False),
    ("LineNum", T.IntegerType(), False),
    ("ItemCode", T.StringType(), True),
    ("ItemDescription", T.StringType(), True),
    ("Quantity", MONEY, True),
    ("UnitPrice", MONEY, True),
    ("LineTotal", MONEY, True),
    ("ExtractedDate", TS, True),
)

SALES_FACT = _schema(
    ("FactID", T.LongType(), False),
    ("OrderDateKey", T.IntegerType(), True),
    ("CustomerKey", T.LongType(), True),
    ("ProductKey", T.LongType(), True),
    ("SalesRepKey", T.LongType(), True),
    ("OrderID", T.LongType(), True),
    ("Quantity", MONEY, True),
    ("UnitPrice", MONEY, True),
    ("LineTotal", MONEY, True),
    ("OrderTotal", MONEY, True),
    ("CreatedDate", TS, True),
)

DATE_DIM = _schema(
    ("DateKey", T.IntegerType(), False),
    ("Date", T.DateType(), True),
    ("Year", T.IntegerType(), True),
    ("Quarter", T.IntegerType(), True),
    ("Month", T.IntegerType(), True),
    ("MonthName", T.StringType(), True),
    ("Week", T.IntegerType(), True),
    ("DayOfYear", T.IntegerType(), True),
    ("DayOfMonth", T.IntegerType(), True),
    ("DayOfWeek", T.IntegerType(), True),
    ("DayName", T.StringType(), True),
    ("IsWeekend", T.BooleanType(), True),
    ("IsHoliday", T.BooleanType(), True),
)

INPUTS: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "order_details": ORDER_DETAILS,
    "customers": CUSTOMERS,
    "sales_reps": SALES_REPS,
    "products": PRODUCTS,
    "source_headers": SOURCE_HEADERS,
    "source_lines": SOURCE_LINES,
    "order_changes": ORDER_CHANGES,
    "access_audit": ACCESS_AUDIT,
    "role_members": ROLE_MEMBERS,
    "permission_grants": PERMISSION_GRANTS,
    "db_objects": DB_OBJECTS,
}

TARGETS: dict[str, T.StructType] = {
    "staged_headers": STAGED_HEADERS,
    "staged_lines": STAGED_LINES,
    "sales_fact": SALES_FACT,
    "date_dim": DATE_DIM,
    "access_audit": ACCESS_AUDIT,
}
