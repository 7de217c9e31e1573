"""Code-list tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.feeds import Feeds


def load_lookups(feeds: Feeds) -> dict[str, DataFrame]:
    """Status types, trade types, industries and tax rates, as delivered."""
    codes = feeds.code_list("type_codes")
    return {
        "statustype": codes.filter(F.col("tc_list") == "StatusType").select(
            F.col("tc_id").alias("st_id"), F.col("tc_name").alias("st_name")),
        "tradetype": codes.filter(F.col("tc_list") == "TradeType").select(
            F.col("tc_id").alias("tt_id"), F.col("tc_name").alias("tt_name"),
            F.col("tc_is_sell").alias("tt_is_sell"), F.col("tc_is_mrkt").alias("tt_is_mrkt")),
        "industry": feeds.code_list("industries"),
        "taxrate": feeds.code_list("tax_rates"),
    }
