"""Company and industry dimensions from landed JSON and HTML payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions import columns as C
from tickerbook.sources import payloads as P

# Stocks the company table leaves out, and the industry the industry table leaves out.
EXCLUDED_STOCKS = (1409, 1718, 2207, 2905)
EXCLUDED_INDUSTRIES = (17,)

# JSON keys of a company record, in the order of the company table's columns.
COMPANY_KEYS = {
    "report_date": "出表日期",
    "stock_code": "公司代號",
    "company_name": "公司名稱",
    "company_abbreviation": "公司簡稱",
    "foreign_registration": "外國企業註冊地國",
    "industry": "產業別",
    "business_id": "營利事業統一編號",
    "founded_date": "成立日期",
    "listed_date": "上市日期",
}


def latest_company_records(payloads: DataFrame) -> DataFrame:
    """Objects of every company payload landed for the latest requested date."""
    return P.company_records(P.latest_request_date(payloads, "company_json"))


def company_info(records: DataFrame, excluded=EXCLUDED_STOCKS) -> DataFrame:
    """Typed company rows: Gregorian report date, NULL for the domestic marker, stocks removed."""
    get = {name: F.col("record").getItem(key) for name, key in COMPANY_KEYS.items()}
    out = records.select(
        C.roc_compact_date(get["report_date"]).alias("report_date"),
        get["stock_code"].alias("stock_code"),
        get["company_name"].alias("company_name"),
        get["company_abbreviation"].alias("company_abbreviation"),
        C.null_if_marker(get["foreign_registration"]).alias("foreign_registration"),
        get["industry"].alias("industry"),
        get["business_id"].alias("business_id"),
        C.compact_date(get["founded_date"]).alias("founded_date"),
        C.compact_date(get["listed_date"]).alias("listed_date"),
    )
    return out.where(~C.is_excluded("stock_code", excluded))


def latest_industry_page(payloads: DataFrame) -> DataFrame:
    """The industry page with the latest fetch (ties: larger payload id)."""
    return P.latest_payload(P.of_source(payloads, "industry_page"))


def industry(options: DataFrame, excluded=EXCLUDED_INDUSTRIES) -> DataFrame:
    """(code, name) per option: characters 1-2 and everything from the 4th, untrimmed."""
    rows = options.select(
        F.substring("option", 1, 2).alias("industry_code"),
        F.expr("substring(option, 4)").alias("industry_name"),
    )
    return rows.where(~C.is_excluded("industry_code", excluded))


def company_industry(company: DataFrame, industries: DataFrame) -> DataFrame:
    """Companies with their industry name; NULL, unknown or removed industries vanish.

    The industry side is one page's option list, so it is broadcast.
    """
    joined = company.join(F.broadcast(industries), company.industry == industries.industry_code)
    return joined.select(
        company.report_date,
        company.stock_code,
        company.company_abbreviation,
        industries.industry_name,
        industries.industry_code,
    )


def company_info_changes(payloads: DataFrame) -> DataFrame:
    """Field-level differences between the two latest company snapshots.

    Codes in only one snapshot give one ``*added*`` or ``*removed*`` row; a
    code repeated within a snapshot is represented by its last record. The
    payloads are parsed once: one grouped pass picks each code's old and new
    record, and one explode emits every output row.
    """
    of = P.of_source(payloads, "company_json")
    dates = of.select("req_date").distinct()
    newest = dates.agg(F.max("req_date")).scalar()
    older = dates.where(F.col("req_date") < newest).agg(F.max("req_date")).scalar()
    recs = P.company_records(of.where((F.col("req_date") == newest) | (F.col("req_date") == older)))
    order = F.struct("fetched_at", "payload_id", "record_no")
    code = F.col("record")["公司代號"]
    pairs = recs.groupBy(code.alias("stock_code")).agg(
        F.max_by("record", F.when(F.col("req_date") == older, order)).alias("old_record"),
        F.max_by("record", F.when(F.col("req_date") == newest, order)).alias("new_record"),
    )
    old, new = F.col("old_record"), F.col("new_record")
    fields = (
        F.when(old.isNull(), F.array(F.lit("*added*")))
        .when(new.isNull(), F.array(F.lit("*removed*")))
        .otherwise(F.array_distinct(F.concat(F.map_keys(old), F.map_keys(new))))
    )
    rows = pairs.select("stock_code", "old_record", "new_record", F.explode(fields).alias("field"))
    marker = F.col("field").isin("*added*", "*removed*")
    out = rows.select(
        "stock_code",
        "field",
        F.when(~marker, old[F.col("field")]).alias("old_value"),
        F.when(~marker, new[F.col("field")]).alias("new_value"),
    )
    return out.where(marker | ((F.col("field") != "出表日期") & ~F.col("old_value").eqNullSafe(F.col("new_value"))))
