"""Named groups of Spanish system indicators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.plans.ingest import landed
from gridframe.sources import json_feeds as jf

# The publisher's indicator ids in each group, as single ids and ranges.  An id may be in several groups.
INDICATOR_GROUPS = {
    "measured_generation": "1150-1152 1154-1158 1161-1173 1175-1183 10035-10041 10043-10047 10062",
    "demand_history": "545 1293 1740 1741 2053 10004 10027 10141 10142 10279 10350",
    "interchange_morocco_history": "30 34 65 69 100 104 448 452 559 563 1176 1180 1429 1433 10016 10046 10122 10209 10277",
    "interchange_portugal_history": "29 33 64 68 99 103 447 451 557 561 691 693 1175 1179 1428 1432 1680 1681 1686 1687 "
                                    "10014 10044 10208 10276",
    "interchange_france_history": "28 32 63 67 98 102 446 450 488 492 533 534 556 557 560 690 692 1099 1100 1174 1178 1427 "
                                  "1431 1678 1679 1844 1848 10015 10045 10104 10207 10275",
    "interchange_andorra_history": "31 35 66 70 98 101 105 449 453 491 495 558 562 1177 1181 1430 1434 10017 10047 10131 "
                                   "10210 10278",
    "interchange_balearic_history": "26 61 96 571 572 1173 1425",
    "realtime_history": "546-563 1294-1297 1743-1755 1820-1822 10206-10210 10351-10356",
    "daily_operating_history": "1-35 10064 10073-10075 10077 10086 10095 10104 10113 10122 10131 10167 10186 10220 10258",
    "p48_history": "71-105 365-371 10008-10017 10024-10027 10042 10061 10063 10237 10238",
    "generation_capacity": "464-472 474 476 478 479 1475 1477-1481 1483-1487 1489",
}


def members(ids: str) -> list[int]:
    """The numbers named by single ids and ranges, such as ``3 5-7``."""
    spans = [part.split("-") for part in ids.split()]
    return sorted({n for span in spans for n in range(int(span[0]), int(span[-1]) + 1)})


def tag_groups(values: DataFrame, groups: Mapping[str, str] = INDICATOR_GROUPS) -> DataFrame:
    """Values of grouped indicators, once for each group that holds their ``indicator_id``; others drop out."""
    rows = [(name, i) for name, ids in groups.items() for i in members(ids)]
    table = values.sparkSession.createDataFrame(rows, "indicator_group string, indicator_id int")
    return values.join(table, "indicator_id").select("indicator_group", *values.columns)


def select_indicator_groups(spark: SparkSession, root: str, groups: Mapping[str, str] = INDICATOR_GROUPS) -> DataFrame:
    """Landed Spanish indicator values of the named groups, last value winning."""
    return tag_groups(jf.indicator_values(landed(spark, root))[0].rows, groups)
