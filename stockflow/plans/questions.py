"""Dashboard questions: tag intents, answer them from the named reports, and run SQL.

Each function takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.calc import add_calculated_fields
from stockflow.functions.intent import UNRESOLVED, question_intent, simple_question_intent
from stockflow.operators import sales_reports, stock_reports
from stockflow.operators.ledger import accepted_movements
from stockflow.plans.workspace import DEFAULT_AS_OF, Workspace
from stockflow.sources import store

# The report behind each intent, as the dashboard presets run it.
TOP_SELLING_DAYS, TOP_SELLING_LIMIT = 30, 10
PLATFORM_DAYS, MOVEMENT_DAYS = 30, 7


def tag_question_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Each question with the report it asks for, a chart type and a title."""
    q = Workspace(spark, folder).table("questions")
    return q.select("question_id", question_intent(F.col("question")).alias("t")).select(
        "question_id", "t.intent", "t.chart_type", "t.title")


def intent_reports(ws: Workspace, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The report frame each intent names, with derived fields added where possible."""
    movements = accepted_movements(ws.products, ws.movements).withColumn(
        "movement_date", F.to_date("created_at"))
    reports = {
        "top_selling": sales_reports.top_selling(ws.sales_records, ws.products, as_of,
                                                 TOP_SELLING_DAYS, TOP_SELLING_LIMIT),
        "below_buffer": stock_reports.below_buffer(ws.posted_products),
        "platform_sales": sales_reports.platform_sales(ws.sales_records, as_of, PLATFORM_DAYS),
        "negative_stock": stock_reports.negative_stock(ws.posted_products),
        "movement_summary": sales_reports.movement_summary(movements, ws.products, as_of,
                                                           MOVEMENT_DAYS),
        "table_stats": ws.posted_products.agg(F.count(F.lit(1)).alias("total_products")),
    }
    return {k: add_calculated_fields(v) for k, v in reports.items()}


def answer_question(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row, as JSON, of each report that some question asks for, with the number of
    questions that ask. A question finds its answer by its intent (tag_question_intent), so a
    report runs and appears once, however many questions name it."""
    ws = Workspace(spark, folder)
    asked = tag_question_intent(spark, folder).groupBy("intent", "chart_type", "title").agg(
        F.count(F.lit(1)).alias("question_count"))
    return asked.where(F.col("intent") != UNRESOLVED).join(
        answer_rows(intent_reports(ws, as_of)), "intent")


def answer_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of all reports as (intent, answer)."""
    rows = [report.select(F.lit(intent).alias("intent"),
                          F.to_json(F.struct(*report.columns)).alias("answer"))
            for intent, report in reports.items()]
    return reduce(DataFrame.unionByName, rows)


SIMPLE_TOP_SELLING = 5
#: Report columns that an answer shows under their own names, where a report has them.
ANSWER_FIELDS = {"msku": "string", "order_count": "bigint", "stock_status": "string",
                 "selling_price": "double", "category": "string"}


def numbered_answer(intent: str, report: DataFrame, label: str, value: str, descending: bool = True) -> DataFrame:
    """All rows of a report in one shape for every report, numbered by value, then by code or
    label. A report has no more rows than there are products."""
    order = [F.desc(value) if descending else F.asc(value), "msku" if "msku" in report.columns else label]
    fields = [(F.col(name) if name in report.columns else F.lit(None)).cast(kind).alias(name)
              for name, kind in ANSWER_FIELDS.items()]
    return report.select(
        F.lit(intent).alias("intent"), F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        F.col(label).alias("label"), F.col(value).cast("long").alias("value"), *fields)


def answer_simple_questions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row of each report that some question asks for by the simple keyword rules. Each
    question is written with its intent; a report appears once, however often it is asked for."""
    ws = Workspace(spark, folder)
    root = store.new_run_dir(spark, "simple_questions")
    tag = simple_question_intent(F.col("question")).alias("tag")
    store.commit_table(ws.table("questions").where("question IS NOT NULL").select(
        "question_id", "question", tag).select("question_id", "question", "tag.*"), root, "question_intents")
    asked = store.read_current(spark, root, "question_intents").groupBy("intent", "chart_type", "title").agg(
        F.count(F.lit(1)).alias("question_count"))
    sales, products, stocked = ws.sales_records, ws.products, ws.posted_products
    answers = [
        numbered_answer("top_selling", sales_reports.top_selling(sales, products, as_of, None, SIMPLE_TOP_SELLING),
                        "product_name", "total_sold"),
        numbered_answer("inventory_status", stock_reports.inventory_status(stocked), "product_name",
                        "current_stock", descending=False),
        numbered_answer("platform_sales", sales_reports.platform_sales(sales, as_of, None), "platform",
                        "total_quantity"),
        numbered_answer("category_performance", sales_reports.category_performance(sales, products), "category",
                        "total_quantity"),
        numbered_answer("top_stocked", stock_reports.top_stocked(stocked), "product_name", "current_stock"),
    ]
    return asked.join(reduce(DataFrame.unionByName, answers), "intent").select(
        "intent", "chart_type", "title", "question_count", "position", "label", "value", *ANSWER_FIELDS)


SQL_TABLES = ("inventory_sheet", "sku_sheet", "combo_sheet", "stock_movements")

DEFAULT_SQL = (
    "SELECT m.movement_type, count(*) AS requests, sum(m.quantity_change) AS net_change "
    "FROM stock_movements m JOIN products p ON m.msku = p.msku "
    "GROUP BY m.movement_type ORDER BY m.movement_type"
)


def register_views(ws: Workspace) -> None:
    """Sheets and ledger tables as temporary views under their table names."""
    for name in SQL_TABLES:
        ws.table(name).createOrReplaceTempView(name)
    ws.posted_products.createOrReplaceTempView("products")
    ws.sku_mappings.createOrReplaceTempView("sku_mappings")
    ws.combo_products.createOrReplaceTempView("combo_products")
    ws.resolved_components.createOrReplaceTempView("combo_components")
    ws.posted_movements.createOrReplaceTempView("inventory_movements")


def run_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_SQL,
            args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the sheet and ledger tables; errors are raised, not hidden."""
    register_views(Workspace(spark, folder))
    return spark.sql(statement, args or None)
