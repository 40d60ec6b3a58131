"""Text operators on hand-picked descriptions, one case per rule or trap."""

import pytest
from jobmarket.functions.text import classify_workplace, extract_years, normalize_text, tag_skills, year_rule_decided

SKILL_CASES = [
    ("Python, SQL och Azure", ["python", "sql", "azure"]),
    ("dbt before Snowflake before PYTHON", ["python", "snowflake", "dbt"]),
    ("sql SQL MySQL Postgres", ["sql"]),
    ("PostgreSQL", ["sql"]),
    ("NoSQL, MSSQL, python3", []),
    ("T-SQL", ["sql"]),
    ("PySpark", ["pyspark"]),
    ("py spark", ["pyspark", "spark"]),
    ("py-spark", ["spark"]),
    ("Apache Spark on Databricks with Apache Airflow", ["spark", "databricks", "airflow"]),
    ("Amazon Web Services or Google Cloud Platform", ["aws", "gcp"]),
    ("AWS/GCP/Microsoft Azure", ["azure", "aws", "gcp"]),
    ("Power BI and SQL Server", ["sql", "power bi"]),
    ("PowerBI, MySQL", ["sql", "power bi"]),
    ("Power-BI, Postgres", ["sql", "power bi"]),
    ("Power  BI, Power BI", []),
    ("Pythonutvecklare", []),
    ("Python-utvecklare", ["python"]),
    ("Azureövervakning", []),
    ("python_dev", []),
    ("✔️Python", ["python"]),
    ("ideas that spark joy", ["spark"]),
    ("", []),
    (None, []),
    ("Azureövervakning", []),  # decomposed ö: the base letter still joins the word
    ("amazon  web services", []),
    ("(Snowflake)", ["snowflake"]),
    ("Databricks.\nAirflow", ["databricks", "airflow"]),
]

WORKPLACE_CASES = [
    ("Jobba på distans", "remote"),
    ("Fully REMOTE work", "remote"),
    ("Du kan ARBETA HEMIFRÅN", "remote"),
    ("Hemarbete erbjuds", "remote"),
    ("Hybrid work", "hybrid"),
    ("Vi tillämpar hybridarbete", "hybrid"),
    ("Remote or hybrid", "hybrid"),
    ("Distansarbete", "not_specified"),
    ("No remote option", "remote"),
    ("hybrid cloud", "hybrid"),
    ("work remotely", "not_specified"),
    ("distansövning", "not_specified"),
    ("arbeta  hemifrån", "not_specified"),
    ("", "unknown"),
    (None, "unknown"),
    ("   ", "not_specified"),
]

YEAR_CASES = [
    ("Minst 3 års erfarenhet", 3, 1),
    ("minst 4 år i rollen", 4, 2),
    ("5+ years", 5, 3),
    ("6 + års erfarenhet", 6, 3),
    ("7 ÅRS ERFARENHET", 7, 4),
    ("1 år erfarenhet", 1, 4),
    ("8 års relevant erfarenhet", 8, 5),
    ("9 års arbetslivserfarenhet", 9, 6),
    ("10 år inom branschen", 10, 7),
    ("At least 11 years", 11, 8),
    ("Minimum 12 years", 12, 9),
    ("15 years of experience", 15, 10),
    ("0 years experience", 0, 10),
    ("20 years experience", 20, 10),
    ("21 years experience", None, 10),
    ("25+ years in business, you have at least 3 years", None, 3),
    ("at least 2 years, ideally 5+ years", 5, 3),
    ("2+ years here, 7+ years there", 2, 3),
    ("minst 18 år", 18, 2),
    ("minst 18 år och minst 2 års erfarenhet", 2, 1),
    ("3-5 års erfarenhet", 5, 4),
    ("1.5 years of experience", 5, 10),
    ("1 year of experience", None, None),
    ("5 years' experience", None, None),
    ("fem års erfarenhet", None, None),
    ("minst 4 år", 4, 2),
    ("007 years experience", 7, 10),
    ("999999999999+ years, at least 3 years", None, 3),
    ("9" * 60 + " years experience", None, 10),
    ("", None, None),
    (None, None, None),
    ("５ years experience", 5, 10),  # full-width digit
    ("minst\n2\tår", 2, 2),
]


def _run(spark, cases, column):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, d string")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


def test_skill_cases(spark):
    got = _run(spark, SKILL_CASES, tag_skills("d"))
    for (text, want), value in zip(SKILL_CASES, got):
        assert value == want, text


def test_workplace_cases(spark):
    got = _run(spark, WORKPLACE_CASES, classify_workplace("d"))
    for (text, want), value in zip(WORKPLACE_CASES, got):
        assert value == want, text


@pytest.mark.parametrize("part", ["years", "rule"])
def test_year_cases(spark, part):
    column = extract_years("d") if part == "years" else year_rule_decided(normalize_text("d"))
    got = _run(spark, YEAR_CASES, column)
    for (text, years, rule), value in zip(YEAR_CASES, got):
        assert value == (years if part == "years" else rule), text


def test_features_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("Python 5+ years remote",)], "d string")
    plan = df.select(tag_skills("d"), classify_workplace("d"), extract_years("d"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
