"""Declared rules of the source schemas: required columns, text limits, keys, references, checks, defaults.

These mirror the DDL of the three domains. Text limits are ``varchar(n)`` widths; references are
child column -> (parent table, parent key); delete actions say what a parent delete does to children.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from tablekeeper.operators.constraints import TableRules

# varchar(n) widths of text columns, per table (characters).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "lend_authors": {"full_name": 100, "country": 10},
    "lend_categories": {"category_name": 50},
    "lend_books": {"title": 100},
    "lend_readers": {"full_name": 100, "email": 100},
    "borrowings": {},
    "shop_customers": {"full_name": 100, "email": 100},
    "shop_products": {"product_name": 100},
    "shop_orders": {},
    "order_items": {},
    "order_log": {"action": 50},
    "circ_readers": {"first_name": 100, "last_name": 100, "email": 150, "phone": 20},
    "circ_books": {"title": 255, "isbn": 20},
    "library_cards": {"card_number": 20},
    "circ_authors": {"first_name": 100, "last_name": 100},
    "loans": {},
}

# Foreign keys: child table -> {column: (parent table, parent key)}.
REFERENCES: dict[str, dict[str, tuple[str, str]]] = {
    "lend_books": {"author_id": ("lend_authors", "author_id"), "category_id": ("lend_categories", "category_id")},
    "borrowings": {"book_id": ("lend_books", "book_id"), "reader_id": ("lend_readers", "reader_id")},
    "shop_orders": {"customer_id": ("shop_customers", "customer_id")},
    "order_items": {"order_id": ("shop_orders", "order_id"), "product_id": ("shop_products", "product_id")},
    "library_cards": {"reader_id": ("circ_readers", "id")},
    "book_authors": {"book_id": ("circ_books", "id"), "author_id": ("circ_authors", "id")},
    "loans": {"book_id": ("circ_books", "id"), "reader_id": ("circ_readers", "id")},
}

# What deleting a parent row does to the child rows that reference it.
CASCADE, RESTRICT = "cascade", "restrict"
ON_DELETE: dict[tuple[str, str], str] = {
    ("lend_books", "author_id"): RESTRICT,
    ("lend_books", "category_id"): RESTRICT,
    ("borrowings", "book_id"): RESTRICT,
    ("borrowings", "reader_id"): RESTRICT,
    ("shop_orders", "customer_id"): RESTRICT,
    ("order_items", "order_id"): RESTRICT,
    ("order_items", "product_id"): RESTRICT,
    ("library_cards", "reader_id"): CASCADE,
    ("book_authors", "book_id"): CASCADE,
    ("book_authors", "author_id"): CASCADE,
    ("loans", "book_id"): RESTRICT,
    ("loans", "reader_id"): CASCADE,
}

# Column defaults: a literal, or "today" / "now" resolved from the call's as_of.
DEFAULTS: dict[str, dict[str, object]] = {
    "shop_customers": {"balance": 0},
    "shop_orders": {"order_date": "now", "total_amount": 0},
    "order_log": {"log_date": "now"},
    "library_cards": {"issue_date": "today"},
    "circ_books": {"total_copies": 1},
    "loans": {"loan_date": "today", "is_returned": False},
}


def current_year() -> int:
    return dt.date.today().year


def lending_catalog_rules() -> list[TableRules]:
    """Length and reference rules of the lending catalog tables."""
    return [
        TableRules("lend_books", "book_id", lengths=TEXT_LIMITS["lend_books"], references=REFERENCES["lend_books"]),
        TableRules("lend_authors", "author_id", lengths=TEXT_LIMITS["lend_authors"]),
        TableRules("lend_categories", "category_id", lengths=TEXT_LIMITS["lend_categories"]),
        TableRules("lend_readers", "reader_id", lengths=TEXT_LIMITS["lend_readers"]),
    ]


def shop_rules() -> list[TableRules]:
    """Keys, required values, references, unique email and lengths of the shop tables."""
    return [
        TableRules(
            "shop_customers",
            "customer_id",
            required=("full_name", "email"),
            lengths=TEXT_LIMITS["shop_customers"],
            unique=("email",),
            key_rule=True,
        ),
        TableRules(
            "shop_products",
            "product_id",
            required=("product_name", "price", "stock_quantity"),
            lengths=TEXT_LIMITS["shop_products"],
            key_rule=True,
        ),
        TableRules("shop_orders", "order_id", references=REFERENCES["shop_orders"], key_rule=True),
        TableRules(
            "order_items",
            "order_item_id",
            required=("quantity", "price"),
            references=REFERENCES["order_items"],
            key_rule=True,
        ),
    ]


def circulation_catalog_rules(year: int) -> list[TableRules]:
    """Required values, unique keys, lengths and value checks of circulation readers and books."""
    published = F.col("published_year")
    return [
        TableRules(
            "circ_readers",
            "id",
            required=("first_name", "last_name", "email"),
            lengths=TEXT_LIMITS["circ_readers"],
            unique=("email",),
        ),
        TableRules(
            "circ_books",
            "id",
            required=("title", "isbn"),
            lengths=TEXT_LIMITS["circ_books"],
            unique=("isbn",),
            checks={
                "check:published_year": (published >= 1) & (published <= F.lit(year)),
                "check:total_copies": F.col("total_copies") >= 0,
            },
        ),
    ]


def loan_rules() -> TableRules:
    """Required values, references, the return-date check and the key of loans."""
    return TableRules(
        "loans",
        "id",
        required=("book_id", "reader_id", "loan_date"),
        checks={"check:return_date": F.col("return_date") >= F.col("loan_date")},
        references=REFERENCES["loans"],
        key_rule=True,
    )


def circulation_table_rules(year: int) -> list[TableRules]:
    """Every declared rule of the circulation tables that inserts must keep, parent tables first."""
    readers, books = circulation_catalog_rules(year)
    loans = loan_rules()
    return [
        replace(readers, required=("id", *readers.required), unique=("id", *readers.unique)),
        replace(books, required=("id", *books.required), unique=("id", *books.unique)),
        TableRules(
            "library_cards",
            "id",
            required=("id", "reader_id", "card_number", "issue_date"),
            lengths=TEXT_LIMITS["library_cards"],
            unique=("id", "card_number", "reader_id"),
            references=REFERENCES["library_cards"],
        ),
        TableRules(
            "book_authors",
            "book_id",
            required=("book_id", "author_id"),
            unique=(("book_id", "author_id"),),
            references=REFERENCES["book_authors"],
        ),
        replace(loans, required=("id", *loans.required), unique=("id",)),
    ]
