"""Jobs on who buys what: categories by customer profile and bought together, and the
standard spelling of names that such reports group by."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import profiles as P
from vitrine.operators import standardize as N
from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.session import scratch_dir, stored
from vitrine.sources.store import TableStore


def category_ranking_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories sell best in each season, by country, status and age of the buyer."""
    inp = RetailInputs(spark, folder)
    return P.category_ranking_by_profile(inp.sales, inp.customers, inp.catalogue, inp.categories)


CATEGORY_RANKING_BY_PROFILE_SQL = SALES_CTES + """,
lines AS (
  SELECT s.prix_total, a.saison, k.id_group, k.nom_group, c.pays, c.statut_membre,
         CASE WHEN c.age BETWEEN 0 AND 120 THEN CAST(c.age // 10 * 10 AS VARCHAR) END AS age
  FROM sales s JOIN cust c USING (id_client) JOIN art a USING (id_article) JOIN cat k USING (id_article)
),
profiles AS (
  SELECT 'pays' AS profil, pays AS valeur, * FROM lines
  UNION ALL SELECT 'statut_membre', statut_membre, * FROM lines
  UNION ALL SELECT 'age', age, * FROM lines
)
SELECT profil, valeur, saison, id_group, any_value(nom_group) AS categorie, count(*) AS nb_ventes,
       sum(prix_total) AS ca_total,
       rank() OVER (PARTITION BY profil, valeur, saison ORDER BY sum(prix_total) DESC) AS rang
FROM profiles GROUP BY profil, valeur, saison, id_group
"""


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories bought by the same customer within a month."""
    inp = RetailInputs(spark, folder)
    return P.basket_affinity(inp.sales, inp.categories)


BASKET_AFFINITY_SQL = SALES_CTES + """,
b AS (SELECT DISTINCT id_client, date_trunc('month', date_achat) AS mois, id_group, nom_group
      FROM sales LEFT JOIN cat USING (id_article)),
total AS (SELECT count(DISTINCT (id_client, mois)) AS n FROM b),
one AS (SELECT id_group, count(*) AS n FROM b WHERE id_group IS NOT NULL GROUP BY id_group),
two AS (
  SELECT x.id_group AS a, y.id_group AS b, any_value(x.nom_group) AS na, any_value(y.nom_group) AS nb, count(*) AS n
  FROM b x JOIN b y ON x.id_client = y.id_client AND x.mois = y.mois AND x.id_group < y.id_group GROUP BY ALL
)
SELECT two.a, two.b, na, nb, two.n, two.n / total.n,
       CAST(two.n AS DOUBLE) * total.n / (CAST(p.n AS DOUBLE) * q.n)
FROM two, total, one p, one q WHERE p.id_group = two.a AND q.id_group = two.b
"""


def standardize_into(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the tables with standard values in one commit and return what became of
    each value."""
    standards = stored(N.standard_values(tables))
    store.publish({name: store.stage(name, df)
                   for name, df in N.standardized_tables(tables, standards).items()})
    return standards


def standardize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Standard spellings of a folder's countries, statuses, channels, seasons, colours and
    categories, applied to its tables in a fresh store."""
    inp = RetailInputs(spark, folder)
    return standardize_into({t: inp.table(t) for t in N.NAMED_VALUES},
                            TableStore(spark, scratch_dir(spark, "standard")))


STANDARDIZE_VALUES_SQL = """
WITH v AS (
  SELECT 'customers' AS t, 'pays' AS c, pays AS v FROM customers
  UNION ALL SELECT 'customers', 'statut_membre', statut_membre FROM customers
  UNION ALL SELECT 'purchases', 'canal', canal FROM purchases
  UNION ALL SELECT 'articles', 'saison', saison FROM articles
  UNION ALL SELECT 'articles', 'couleur', couleur FROM articles
  UNION ALL SELECT 'product_groups', 'nom_group', nom_group FROM product_groups
),
f AS (SELECT t, c, v, count(*) AS n, trim(nfc_normalize(v), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS form
      FROM v WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT t, c, lower(form) AS k, form, sum(n) AS n FROM f GROUP BY t, c, form
      QUALIFY row_number() OVER (PARTITION BY t, c, lower(form) ORDER BY sum(n) DESC, form) = 1)
SELECT f.t, f.c, f.v, nullif(s.form, ''), f.n FROM f JOIN s ON f.t = s.t AND f.c = s.c AND lower(f.form) = s.k
"""
