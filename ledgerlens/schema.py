"""Explicit schemas of the ledger tables.

Every table is read and written with one of these ``StructType`` values; no
schema is ever inferred.  Primary keys, foreign keys, value domains and length
limits are kept as metadata here and drive the quality checks.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

S, D, B, TS = StringType(), DateType(), BooleanType(), TimestampNTZType()


def _st(*cols):
    return StructType([StructField(n, t, True) for n, t in cols])


BRANCHES = _st(("branch_id", S), ("branch_name", S), ("city", S), ("state", S), ("zip_code", S),
               ("phone", S), ("branch_type", S), ("opened_date", D), ("is_active", B),
               ("created_at", TS))

CUSTOMERS = _st(("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
                ("phone_number", S), ("date_of_birth", D), ("address", S), ("city", S),
                ("state", S), ("zip_code", S), ("country", S), ("registration_date", D),
                ("customer_segment", S), ("kyc_status", S), ("is_active", B),
                ("annual_income", DecimalType(15, 2)), ("occupation", S), ("nationality", S),
                ("created_at", TS))

ACCOUNTS = _st(("account_id", S), ("customer_id", S), ("branch_id", S), ("account_type", S),
               ("account_status", S), ("customer_segment", S), ("currency", S),
               ("opening_balance", DecimalType(18, 2)), ("current_balance", DecimalType(18, 2)),
               ("interest_rate", DecimalType(5, 2)), ("opened_at", D),
               ("credit_limit", DecimalType(15, 2)), ("overdraft_limit", DecimalType(15, 2)),
               ("created_at", TS))

TRANSACTIONS = _st(("transaction_id", S), ("account_id", S), ("transaction_type", S),
                   ("transaction_date", D), ("transaction_time", S), ("transaction_timestamp", TS),
                   ("amount", DecimalType(18, 2)), ("currency", S), ("direction", S),
                   ("payment_method", S), ("channel", S), ("merchant_name", S),
                   ("merchant_category", S), ("counterparty_account", S),
                   ("destination_country", S), ("customer_segment", S),
                   ("account_status_at_tx", S), ("status", S), ("failure_reason", S),
                   ("reference_number", S), ("is_flagged", B), ("notes", S), ("created_at", TS))

FLAGS = _st(("flag_id", S), ("transaction_id", S), ("account_id", S), ("rule_id", S),
            ("flag_reason", S), ("risk_level", S), ("risk_score", IntegerType()),
            ("customer_segment", S), ("status", S), ("analyst_assigned", S),
            ("amount", DecimalType(18, 2)), ("destination_country", S), ("flagged_at", TS),
            ("resolved_at", TS), ("notes", S), ("created_at", TS))

# The landed feed: file name and line number, then the ledger's columns from
# transaction_id to notes except currency, is_flagged and created_at, as text.
FEED_TEXT_COLUMNS = [f.name for f in TRANSACTIONS.fields
                     if f.name not in ("currency", "is_flagged", "created_at")]
FEED = StructType([StructField("source_file", S, True), StructField("line_no", LongType(), True)]
                  + [StructField(c, S, True) for c in FEED_TEXT_COLUMNS])

# One row per status change of a stored alert.
CASE_HISTORY = _st(("event_id", LongType()), ("flag_id", S), ("changed_at", TS), ("new_status", S), ("analyst", S),
                   ("recorded_at", TS))

SCHEMAS = {
    "branches": BRANCHES,
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "bank_transactions": TRANSACTIONS,
    "compliance_flags": FLAGS,
    "transaction_feed": FEED,
    "case_history": CASE_HISTORY,
}

# Load order: parents before children.
LEDGER_TABLES = ("branches", "customers", "accounts", "bank_transactions", "compliance_flags")

PRIMARY_KEYS = {
    "branches": "branch_id",
    "customers": "customer_id",
    "accounts": "account_id",
    "bank_transactions": "transaction_id",
    "compliance_flags": "flag_id",
}

# (child table, child column, parent table, parent column, cascades on delete)
FOREIGN_KEYS = [
    ("accounts", "customer_id", "customers", "customer_id", True),
    ("accounts", "branch_id", "branches", "branch_id", False),
    ("bank_transactions", "account_id", "accounts", "account_id", True),
    ("compliance_flags", "transaction_id", "bank_transactions", "transaction_id", True),
    ("compliance_flags", "account_id", "accounts", "account_id", False),
]

# Columns the warehouse schema declares NOT NULL.
NOT_NULL = {
    "branches": ["branch_id", "branch_name"],
    "customers": ["customer_id", "first_name", "last_name", "email", "date_of_birth",
                  "registration_date"],
    "accounts": ["account_id", "account_type", "opened_at"],
    "bank_transactions": ["transaction_id", "transaction_type", "transaction_date",
                          "transaction_time", "transaction_timestamp", "amount", "status"],
    "compliance_flags": ["flag_id", "rule_id", "flagged_at"],
}

# Allowed values of the checked columns of the warehouse schema.
DOMAINS = {
    ("customers", "customer_segment"): ["Retail", "Premium", "Business"],
    ("customers", "kyc_status"): ["Verified", "Pending", "Failed", "Expired"],
    ("accounts", "account_status"): ["Active", "Inactive", "Frozen", "Closed", "Pending Review"],
    ("bank_transactions", "direction"): ["Credit", "Debit"],
    ("compliance_flags", "risk_level"): ["Low", "Medium", "High", "Critical"],
    ("compliance_flags", "status"): ["Pending Review", "Under Investigation", "Cleared",
                                     "Escalated", "Reported to FinCEN"],
}

# Integer ranges of the warehouse schema.
RANGES = {("compliance_flags", "risk_score"): (0, 100)}

# Declared character limits of the warehouse schema's text columns.
MAX_LENGTHS = {
    "branches": {"branch_id": 20, "branch_name": 150, "city": 100, "state": 50, "zip_code": 20,
                 "phone": 50, "branch_type": 50},
    "customers": {"customer_id": 20, "first_name": 100, "last_name": 100, "email": 150,
                  "phone_number": 50, "address": 255, "city": 100, "state": 50, "zip_code": 20,
                  "country": 50, "customer_segment": 50, "kyc_status": 50, "occupation": 100,
                  "nationality": 100},
    "accounts": {"account_id": 20, "customer_id": 20, "branch_id": 20, "account_type": 50,
                 "account_status": 50, "customer_segment": 50, "currency": 3},
    "bank_transactions": {"transaction_id": 20, "account_id": 20, "transaction_type": 50,
                          "currency": 3, "direction": 10, "payment_method": 50, "channel": 50,
                          "merchant_name": 150, "merchant_category": 100,
                          "counterparty_account": 50, "destination_country": 100,
                          "customer_segment": 50, "account_status_at_tx": 50, "status": 50,
                          "failure_reason": 255, "reference_number": 100},
    "compliance_flags": {"flag_id": 100, "transaction_id": 20, "account_id": 20, "rule_id": 50,
                         "risk_level": 20, "customer_segment": 50, "status": 50,
                         "analyst_assigned": 100, "destination_country": 100},
}

# Unique keys besides the primary keys.
UNIQUE = {("customers", "email")}
