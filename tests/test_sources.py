import os

from cardlens.sources.tables import SCHEMAS, read_delimited, read_table, run_sql_file
from tests.conftest import sf_dir


def test_delimited_round_trip(spark, scratch):
    books = read_table(spark, sf_dir("0.001"), "monthly_books")
    path = os.path.join(scratch, "books_csv")
    books.write.mode("overwrite").option("header", True).option("sep", ";").csv(path)
    back = read_delimited(spark, path, "monthly_books")
    assert back.schema == SCHEMAS["monthly_books"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, books.collect()), key=str)
    bare = os.path.join(scratch, "books_bare")
    books.write.mode("overwrite").option("header", False).option("sep", ",").csv(bare)
    assert read_delimited(spark, bare + "/*.csv", "monthly_books", sep=",", header=False).count() == books.count()


def test_sql_file_with_parameters(spark, scratch):
    sql = os.path.join(scratch, "q.sql")
    with open(sql, "w", encoding="utf-8") as fh:
        fh.write("SELECT year_month, count(*) AS n FROM books WHERE year_month >= :since GROUP BY year_month;\n")
    books = read_table(spark, sf_dir("0.001"), "monthly_books")
    got = {r["year_month"]: r["n"] for r in run_sql_file(spark, sql, {"books": books}, since=202306).collect()}
    want = {r["year_month"]: r["count"] for r in books.where("year_month >= 202306").groupBy("year_month").count().collect()}
    assert got == want and got
