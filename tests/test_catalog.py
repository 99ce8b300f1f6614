"""Catalogue, reading-hours and staff-completeness analyses on rows built here (made up for the tests)."""

import math

from ledgerlens.plans import catalog


def test_catalog_score_report(spark):
    cols = ["Name", "Platform", "Year of Release", "Genre", "NA sales", "EU sales", "JP sales", "Other sales",
            "Critic Score", "User Score", "Rating"]
    rows = [
        ("Alpha", "PS2", 2005.0, "Action", 1.0, "0.5", "0.1", 0.1, 85.0, "8.5", "E"),
        ("alpha ", "ps2", 2005.0, "action", 1.0, "0.5", "0.1", 0.1, 85.0, "8.5", "T"),   # same game, other rating
        ("Beta", "X360", 2010.0, "Sports", None, "1.0", "0", 0.2, 100.0, "tbd", "E"),
        ("Gamma", "X360", 2010.0, "Sports", 3.0, "x", "0", 0.0, 50.0, "10", None),
        ("Delta", "PC", 1999.0, "RPG", 1.0, "1", "1", 1.0, 20.0, "2", "M"),               # outside the years
        (None, "PC", 2003.0, "RPG", 1.0, "1", "1", 1.0, 20.0, "2", "M"),                  # no name
        ("Eps", "PC", None, "RPG", 1.0, "1", "1", 1.0, 20.0, "2", "M"),                   # no year
    ]
    schema = ", ".join(f"`{c}` {t}" for c, t in zip(cols, ["string", "string", "double", "string", "double", "string",
                                                            "string", "double", "double", "string", "string"]))
    df = spark.createDataFrame(rows, schema)
    clean = catalog.clean_catalog(df).collect()
    assert len(clean) == 3
    beta = [r for r in clean if r.name == "beta"][0]
    assert beta.na_sales == 3.0 and beta.user_score == -1
    out = {(r.section, r.key): r.value for r in catalog.catalog_score_report(df).collect()}
    assert math.isclose(out[("user_score_band", "high")], 100 / 3)
    assert ("user_score_band", "low") not in out
    assert math.isclose(out[("critic_score_band", "high")], 100 / 3)   # 100 falls outside [80, 100)
    assert math.isclose(out[("critic_score_band", "medium")], 100 / 3)
    assert out[("top_platforms", "x360")] == 2 and out[("top_platforms", "ps2")] == 1
    # beta takes the NA sales of gamma, gamma the EU sales of beta (same platform and year)
    assert sorted(round(r.total_sales, 6) for r in clean if r.platform == "x360") == [4.0, 4.2]


def test_reading_hours_welch(spark):
    a = [1, 2, 2, 3, 4, 5, 5, 7, 9, 12]
    b = [0, 1, 1, 2, 2, 3, 3, 4, 5]
    rows = [("A", i, float(v)) for i, v in enumerate(a)] + [("B", 100 + i, float(v)) for i, v in enumerate(b)]
    r = catalog.reading_hours_welch(spark.createDataFrame(rows, "city string, user_id int, hours double"), "A", "B").collect()[0]
    assert math.isclose(r.t_stat, 2.193634, rel_tol=1e-6) and math.isclose(r.p_value, 0.023619, rel_tol=1e-4)


def test_completeness_by_size(spark):
    people = spark.createDataFrame(
        [(1, 10), (2, 10), (3, 20), (4, 30), (5, 30), (6, 30), (7, 30), (8, None)], "id int, company_id int"
    )
    education = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (4, "w")], "person_id int, instituition string")
    got = {r.size_band: (r.companies, r.mean_missing_share) for r in catalog.completeness_by_size(people, education).collect()}
    assert got == {"2": (1, 0.5), "1": (1, 0.0), "4+": (1, 0.75)}
    rows_grain = {r.size_band: r.companies for r in catalog.completeness_by_size(people, education, grain="rows").collect()}
    assert rows_grain == {"3": 1, "1": 1, "4+": 1}
