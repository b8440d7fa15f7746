"""Test product linking on name variants and similar but distinct products. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import make_station_line, write_raw_tables
from tests.support import QUERIES, run_queries
from weathermart.models.product_links import link_products

# Each list holds the name variants of one product, with the best-selling variant first.
PRODUCTS = [
    [
        "Acme Classic Peas 500g",
        "ACME CLASSIC PEAS 500G ",
        "Acme Peas Classic 0.5 kg",
        'Acme "Classic" Peas, 500g',
        "Acme Clas. Peas (500g)",
        "Acme Classic Peas 500g - sweet, tender, picked at dawn",
    ],
    ["Acme Classic Pears 500g"],
    ["Acme Classic Peas 400g"],
    ["Acne Classic Peas 500g"],
    ["Baker's Crème Fraîche 1l", "Bakers Creme Fraiche 1000ml"],
    ["Acme Twin Pack Soap 2pk", "Acme Twin. Soap (2 pack)"],
    ["Acme Crisps - Salted"],
    ["Acme Crisps"],
    ["Acme Smooth Tea"],
    ["Acme Smoky Tea"],
    ["Acme Smo. Tea"],
    ["Acme Yogurt - strawberry, peach, cherry 500g"],
    ["Acme Yogurt - vanilla, toffee, lemon 1kg"],
    ["Acme Ice 1l"],
    ["Acme Ice 1l - mint, lime, pear", "ACME ICE 1L - MINT, LIME, PEAR"],
    ["Acme Ice 1l - rum, nut, fig"],
    [
        "Acme Classic Garden Peas 500g",
        "Acme Clas. Gard. Peas 500g",
        "Acme C. Garden P. 500g.",
    ],
    ["Acme Decaffeinated Tea", "Acme Decaffein. Tea", "Acme Tea Decaf."],
    ["Acme Milk Chocolate 200g", "Acme Milk Choc. 200g"],
    ["Acme Chocolate Milk 200g", "Acme Choc. Milk 200g"],
    [""],
    ["???"],
]


def test_links_name_variants_but_not_similar_products(spark):
    rows = [(f"chain {n}", name) for names in PRODUCTS for n, name in enumerate(names)]
    rows += [("chain 0", names[0]) for names in PRODUCTS] + [
        (None, "x"),
        ("chain 0", None),
    ]
    retail = spark.createDataFrame(rows, ["supermarket_name", "product_name"])
    # One chain categorizes its peas and crème as drinks; they must still be linked.
    category = F.expr("if(product_name RLIKE 'Milk 200g|PEAS|Creme', 'drinks', 'food')")
    links = link_products(retail.withColumn("category_name", category))
    assert sorted(map(tuple, links.collect())) == sorted(
        (f"chain {n}", name, names[0], len(names), len(names))
        for names in PRODUCTS
        for n, name in enumerate(names)
    )


def test_every_listing_is_linked_once(spark, awkward_dir):
    links = QUERIES["match_products_across_chains"](spark, awkward_dir).toPandas()
    assert not links.duplicated(["supermarket_name", "product_name"]).any()
    milk = links[links.product_name.str.strip().str.lower() == "milk"]
    assert (milk.product_name.nunique(), milk.matched_name.nunique()) == (3, 1)


def test_price_comparison_and_weather_lift_use_linked_products(spark, tmp_path):
    def make_sales(
        chain: str, name: str, price: float, day: int, count: int
    ) -> list[tuple]:
        sale_date = date(2024, 1, day)
        return [
            (chain, name, "veg", "kg", n + 1.0, price, sale_date, "Ash")
            for n in range(count)
        ]

    rain_by_day = {20240101: 5, 20240102: 0}
    data_dir = write_raw_tables(
        tmp_path,
        retail_transactions=make_sales("A", "Peas 1kg", 2.0, 1, 20)
        + make_sales("B", "PEAS 1000g", 4.0, 2, 10)
        + make_sales("B", "Pears 1kg", 1.0, 2, 10),
        weather_observations=[
            ("UK1", day, element, value, None, None, None, None)
            for day in rain_by_day
            for element, value in (("TAVG", 50), ("PRCP", rain_by_day[day]))
        ],
        station_lines=[make_station_line("UK1", "51.0", "0.0")],
        city_gazetteer=[("Ash", 51.0, 0.0, "GB", None, 1)],
    )
    query_names = ["linked_price_comparison", "linked_product_weather_lift"]
    prices, lifts = run_queries(
        spark, [(name, data_dir) for name in query_names]
    ).values()

    (comparison,) = prices.result().to_pylist()
    assert (comparison["shared_items"], comparison["price_ratio"]) == (
        1,
        pytest.approx(0.5),
    )
    lift = {
        (r["product_name"], r["weather_label"]): r["lift"]
        for r in lifts.result().to_pylist()
    }
    expected = {"Cold": 1.0, "Rainy": 4 / 3, "Dry": 2 / 3}
    assert lift == pytest.approx(
        {("Peas 1kg", label): expected[label] for label in expected}
    )
