"""CSV splitting, typing, validation, ids and the export round trip.

File contents below are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from tests.conftest import sf_dir
from vitrine import schemas
from vitrine.plans import loading
from vitrine.sources.tables import read_table

TRICKY = ('﻿nom,id_article,prix\r\n"Pull ""long"", col V",1,10.00\r\n'
          '"deux\nlignes",2,"3,50"\r\n\r\n  espace ,3\r\n,4,5.00,extra\n')


def files_df(spark, contents):
    rows = [(i + 1, f"f{i}.csv", table, datetime(2024, 1, 1 + i), text)
            for i, (table, text) in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.CSV_FILES)


GOOD_FILES = {
    "customers": "id_client,age,statut_membre,pays,date_inscription\n1,30,Active,France,2020-01-01\n",
    "product_groups": "description,id_group,nom_group\n,1,Tops\n",
    "articles": "id_article,nom,couleur,prix,saison,note_moyenne\n1,\" Polo\r\n\",\"\",10.00,Été,\n",
    "article_product_groups": "id_group,id_article\n1,1\n",
    "purchases": "id_transaction,id_client,id_article,date_achat,quantite,prix_total,canal\n"
                 "1,1,1,2023-01-01,1,10.00,online\n",
}


def write_files(folder, contents):
    os.makedirs(folder)
    for name, text in contents.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


ODD_TEXTS = ["", " ", None, "\r", "\n", "\r\n", "a\r\nb", "\rx\n\n", '"', '""', ',"', '",\r\n"', " a", "b\t", "é\u0301",
             "\u00a0c", "plain", "\\", "\\\"", "end", "null", "#", "'"]


def test_export_keeps_every_character(spark, workdir):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS)]
    schema = T.StructType.fromDDL('id long, `te"xt,` string, `b` string')
    df = spark.createDataFrame(rows, schema).repartition(3)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part_size in (size, "300"):  # parts of 300 bytes often end within quotes
            spark.conf.set("spark.sql.files.maxPartitionBytes", part_size)
            back = loading.export_table_csv(df, f"{workdir}/export")
            assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_an_empty_table_keeps_its_header(spark, workdir):
    df = spark.createDataFrame([], schemas.ARTICLES)
    assert loading.export_table_csv(df, f"{workdir}/export").collect() == []
    assert spark.read.text(f"{workdir}/export").collect()[0][0] == ",".join(df.columns)


def test_a_renamed_column_is_reported(spark, workdir):
    read_table(spark, sf_dir("sf0.001"), "product_groups").withColumnRenamed("nom_group", "nom") \
        .write.parquet(f"{workdir}/product_groups.parquet")
    with pytest.raises(ValueError, match="nom_group"):
        read_table(spark, workdir, "product_groups")
