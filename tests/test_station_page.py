"""Station name and brand extraction.

Rows, pages and files built here are made up for the tests."""

from pumpline.functions.station_page import extract
from pumpline.operators.stations import extract_station_info

# Page snippets made up for the test.
PAGES = [
    ('<p class="fr-h2"> Relais A </p><p><strong>Marque</strong> : Alpha</p>', ("Relais A", "Alpha", True)),
    ('<p class="x fr-h2">A &amp; <b>B</b></p>', ("A &B", "Indépendant", True)),
    ("<p><strong>Marque :</strong> a:b </p>", ("N/A", "ab", True)),
    ("<p><strong>Marque</strong></p>", ("N/A", "Indépendant", True)),
    ("<p><strong>Marque</strong> </p>", ("N/A", "", True)),
    ("<p><strong>Marque</strong><b>Alpha</b></p>", ("N/A", None, False)),
    ('<p class="fr-h2x">decoy</p><strong>Prix</strong><strong>Marque</strong>\xa0Vireo\xa0',
     ("N/A", "Vireo", True)),
    ('<div><p class="fr-h2">Stop ⛽ <!-- note --> Shop</p></div>', ("Stop ⛽Shop", "Indépendant", True)),
]


def test_extract_cases():
    for html, expected in PAGES:
        assert extract(html) == expected, html


def test_extract_in_spark_skips_unreadable_and_errors(spark):
    rows = [(i, 200, html, None) for i, (html, _) in enumerate(PAGES)] + [(99, 404, "<p>gone</p>", None),
                                                                         (98, 0, None, None)]
    pages = spark.createDataFrame(rows, "s_id long, status int, html string, fetched_at timestamp_ntz")
    got = {r.s_id: (r.Nom_Station, r.Marque) for r in extract_station_info(pages).collect()}
    assert 5 not in got and 98 not in got and 99 not in got
    assert got[0] == ("Relais A", "Alpha") and got[4] == ("N/A", "")
