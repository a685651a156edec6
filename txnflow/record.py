"""Transaction record definition. Every schema in the library is derived from this field list."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A field of the transaction record.

    `source` is the CSV header or profile JSON path that the value is read from. `export_column`
    is the corresponding column in the raw export table, where rows are parsed but not yet cast.
    """

    name: str
    type: str
    source: str = ""
    export_column: str = ""

    @property
    def is_number(self) -> bool:
        return self.type in ("double", "int")

    @property
    def wire_type(self) -> str:
        """The field's type in the JSON wire format, where timestamps are serialized as strings."""
        return "string" if self.type == "timestamp" else self.type


# Field names, order and types are the data contract between producers and the receiver.
EXPORT_FIELDS = (
    Field("transactionid", "string", "TransactionID", "transaction_id"),
    Field("accountid", "string", "AccountID", "account_id"),
    Field("transactionamount", "double", "TransactionAmount", "transaction_amount"),
    Field("transactiondate", "timestamp", "TransactionDate", "transaction_date"),
    Field("transactiontype", "string", "TransactionType", "transaction_type"),
    Field("location", "string", "Location", "location"),
    Field("deviceid", "string", "DeviceID", "device_id"),
    Field("ipaddress", "string", "IP Address", "ip_address"),
    Field("merchantid", "string", "MerchantID", "merchant_id"),
    Field("accountbalance", "double", "AccountBalance", "account_balance"),
    Field(
        "previoustransactiondate",
        "timestamp",
        "PreviousTransactionDate",
        "previous_transaction_date",
    ),
    Field("channel", "string", "Channel", "channel"),
    Field("customerage", "int", "CustomerAge", "customer_age"),
    Field("customeroccupation", "string", "CustomerOccupation", "customer_occupation"),
    Field("transactionduration", "int", "TransactionDuration", "transaction_duration"),
    Field("loginattempts", "int", "LoginAttempts", "login_attempts"),
)
PROFILE_FIELDS = (
    Field("firstname", "string", "name.first"),
    Field("lastname", "string", "name.last"),
    Field("gender", "string", "gender"),
    Field("picture", "string", "picture.large"),
)
FIELDS = EXPORT_FIELDS + PROFILE_FIELDS


def names(fields: Iterable[Field] = FIELDS) -> list[str]:
    """Return the names of `fields`, in order."""
    return [field.name for field in fields]


def select_fields(*field_names: str) -> list[Field]:
    """Look up fields by name, for jobs that need only part of the record."""
    fields_by_name = {field.name: field for field in FIELDS}
    return [fields_by_name[name] for name in field_names]


def typed_schema(fields: Iterable[Field] = FIELDS) -> str:
    """Return the record's DDL schema with native timestamp types."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def wire_schema(fields: Iterable[Field] = FIELDS) -> str:
    """Return the record's DDL schema for the JSON wire format."""
    return ", ".join(f"{field.name} {field.wire_type}" for field in fields)
