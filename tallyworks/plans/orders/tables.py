"""Schemas and constraints for the four stored order tables."""

from tallyworks.functions.numbers import MONEY
from tallyworks.sources.specs import Field, ForeignKey, TableSpec

POSITIONS = TableSpec(
    "job_positions",
    (
        Field("position_id", "bigint", required=True),
        Field("title", "string", required=True),
    ),
    key=("position_id",),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("employee_id", "bigint", required=True),
        Field("surname", "string", required=True),
        Field("given_name", "string", required=True),
        Field("phone", "string"),
        Field("position_id", "bigint", required=True),
    ),
    key=("employee_id",),
    foreign_keys=(ForeignKey("position_id", POSITIONS.name),),
)

CLIENTS = TableSpec(
    "client_orgs",
    (
        Field("client_id", "bigint", required=True),
        Field("organization", "string", required=True),
        Field("phone", "string"),
    ),
    key=("client_id",),
)

ORDERS = TableSpec(
    "client_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("client_id", "bigint", required=True),
        Field("employee_id", "bigint", required=True),
        Field("amount", MONEY, required=True),
        Field("completion_date", "date"),
        Field("is_completed", "int", default="0", sent_flag="status_sent"),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("client_id", CLIENTS.name),
        ForeignKey("employee_id", EMPLOYEES.name),
    ),
)

TABLES_IN_LOAD_ORDER = (POSITIONS, EMPLOYEES, CLIENTS, ORDERS)
