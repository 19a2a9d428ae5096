"""A small retail data set written for these tests, with hand-computed
expected results. Four customers, three groups, four articles (one without
category, one without season) and five sales."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from vitrine import schemas

CUSTOMERS = [
    (1, 30, "Active", "France", date(2019, 1, 1)),
    (2, 45, "Pre-Active", "France", date(2020, 6, 15)),
    (3, 22, "Active", "Suède", date(2021, 3, 10)),
    (4, 60, "Left Club", "Italie", date(2018, 11, 30)),
]
PRODUCT_GROUPS = [(1, "Tops", "Hauts"), (2, "Bottoms", "Bas"), (3, "Kids", None)]
ARTICLES = [
    (1, "Polo Noir", "Noir", D("100.00"), "Été", D("4.0")),
    (2, "Body Bleu", "Bleu", D("50.00"), "Été", D("3.5")),
    (3, "Anorak Vert", "Vert", D("125.00"), "Hiver", D("4.5")),
    (4, "Kimono Rose", "Rose", D("20.00"), None, None),
]
LINKS = [(1, 1), (1, 2), (2, 1), (4, 2)]
SALES = [
    (1, 1, 1, date(2023, 12, 31), 4, D("400.00"), "online"),
    (2, 1, 2, date(2023, 6, 1), 2, D("100.00"), "magasin"),
    (3, 2, 3, date(2023, 12, 1), 4, D("500.00"), "online"),
    (4, 2, 4, date(2022, 1, 15), 1, D("20.00"), "application"),
    (5, 3, 1, date(2020, 2, 29), 1, D("100.00"), "online"),
]


def purchases_rows():
    """Each sale arrives one day after its purchase date."""
    return [(*s, datetime.combine(s[3], datetime.min.time()) + timedelta(days=1)) for s in SALES]


def write_fixture(spark, folder: str) -> str:
    """Write the fixture tables as Parquet under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "customers": CUSTOMERS, "product_groups": PRODUCT_GROUPS, "articles": ARTICLES,
        "article_product_groups": LINKS, "purchases": purchases_rows(),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL_TABLES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
