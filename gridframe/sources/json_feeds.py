"""JSON publications: Belgian operator series and outages, French operator series, Spanish
indicators and Portuguese hydro.

Each job reads whole files with ``from_json`` under an explicit schema,
flattens arrays with ``posexplode`` (so document order is kept) and types
time texts once.  Deduplication keeps the latest landing per key, then the
greatest path, then the element's place in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.functions import local_day_bounds, to_instant, to_wall_clock
from gridframe.operators.series import latest_per_key
from gridframe.sources.landed import Parsed, is_json, landing_order, path_part, text_of, under

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in types.items()])


def parse_json_files(files: DataFrame, schema: T.DataType, prefix: str) -> DataFrame:
    """``path, modification_time, doc, reason`` for the files under ``prefix``.

    ``reason`` is ``empty``, ``malformed_json`` (not JSON at all) or
    ``unexpected_shape`` (JSON of another shape), else NULL.
    """
    text = text_of("content")
    picked = under(files, prefix).select("path", "modification_time", text.alias("_text"))
    doc = F.from_json(F.col("_text"), schema, {"mode": "PERMISSIVE"})
    if isinstance(schema, T.ArrayType):
        # ``from_json`` reads a lone object as an array of one.
        doc = F.when(F.json_array_length("_text").isNotNull(), doc)
    valid = is_json(F.col("_text"))
    out = picked.select("path", "modification_time", doc.alias("doc"), valid.alias("_valid"), F.length("_text").alias("_n"))
    reason = (F.when(F.col("_n") == 0, F.lit("empty"))
              .when(~F.col("_valid"), F.lit("malformed_json"))
              .when(F.col("doc").isNull(), F.lit("unexpected_shape")))
    return out.select("path", "modification_time", "doc", reason.alias("reason"))


def _rejects(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("reason").isNotNull()).select("path", "reason")


def _usable(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("reason").isNull())


def dedupe_landings(rows: DataFrame, key: Sequence[str], columns: Sequence[str], ordinal: Sequence[str],
                    first_in_file: bool, with_landing: bool = False) -> DataFrame:
    """One row per key: latest landing, then greatest path, then first (or last) in the file.

    With ``with_landing`` the winning order is kept as a ``landing`` struct.
    """
    order = landing_order([F.col(c) for c in ordinal], first_in_file=first_in_file)
    tagged = rows.select(*columns, *[o.alias(f"_ord{i}") for i, o in enumerate(order)])
    ords = [F.col(f"_ord{i}") for i in range(len(order))]
    best = latest_per_key(tagged, key, ords)
    return best.select(*columns, *([F.struct(*ords).alias("landing")] if with_landing else []))


def repeated_in_file(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once within one file: ``path, *key, copies``."""
    return (rows.groupBy("path", *key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# -- Belgian operator ------------------------------------------------------

def operator_series(files: DataFrame, prefix: str, element: T.StructType, key: Sequence[str],
                    time_fields: Sequence[str] = ("datetime",), with_landing: bool = False) -> Parsed:
    """Rows of an operator feed published as a top-level JSON array of flat records.

    ``element`` declares the record; ``time_fields`` are read as instants
    with their offsets.  The latest landing wins per ``key``, then the later
    element of the file.  Grid load, total load, generation, wind, solar and
    border flows all use this shape.
    """
    docs = parse_json_files(files, T.ArrayType(element), prefix)
    cols = [(to_instant(F.col(f"e.{f.name}")) if f.name in time_fields else F.col(f"e.{f.name}")).alias(f.name)
            for f in element.fields]
    rows = (_usable(docs).select("path", "modification_time", F.posexplode("doc").alias("i", "e"))
            .select("path", "modification_time", "i", *cols))
    names = [f.name for f in element.fields]
    best = dedupe_landings(rows, list(key), names, ["i"], first_in_file=False, with_landing=with_landing)
    return Parsed(best, _rejects(docs), docs)


GRID_LOAD_ELEMENT = _fields(datetime=S, resolutioncode=S, eliagridload=D)

def _with_confidence(*forecasts: str) -> dict[str, T.DataType]:
    """Forecast columns, each with its 10 and 90 percent confidence bounds."""
    return {f"{name}{part}": D for name in forecasts for part in ("forecast", "confidence10", "confidence90")}


_LOAD_FORECASTS = {**_with_confidence("mostrecent", "dayahead"), "weekaheadforecast": D}
_WEATHER_FORECASTS = _with_confidence("mostrecent", "dayahead11h", "dayahead", "weekahead")
# Record shapes and keys of the Belgian operator's array feeds, by folder under ``elia/``.
OPERATOR_FEEDS = {
    "grid_load": (GRID_LOAD_ELEMENT, ["datetime"]),
    "total_load": (_fields(datetime=S, resolutioncode=S, totalload=D, **_LOAD_FORECASTS), ["datetime"]),
    "rt_gen_byfuel": (_fields(datetime=S, fuelcode=S, resolutioncode=S, generatedpower=D, totalgeneratedpower=D),
                      ["datetime", "fuelcode"]),
    "da_gen_byfuel": (_fields(datetime=S, fuelcode=S, resolutioncode=S, dayaheadgenerationschedule=D),
                      ["datetime", "fuelcode"]),
    "wind_generation_hist": (_fields(datetime=S, offshoreonshore=S, region=S, gridconnectiontype=S, resolutioncode=S,
                                     measured=D, **_WEATHER_FORECASTS, monitoredcapacity=D, loadfactor=D,
                                     decrementalbidid=S),
                             ["datetime", "offshoreonshore", "region", "gridconnectiontype"]),
    "solar_generation_hist": (_fields(datetime=S, region=S, resolutioncode=S, measured=D, **_WEATHER_FORECASTS,
                                      monitoredcapacity=D, loadfactor=D), ["datetime", "region"]),
    "itc_phys_flow": (_fields(datetime=S, controlarea=S, resolutioncode=S, physicalflowatborder=D),
                      ["datetime", "controlarea"]),
    "itc_da_comex": (_fields(datetime=S, country=S, direction=S, resolutioncode=S, commercialschedule=D),
                     ["datetime", "country", "direction"]),
    "itc_total_comex": (_fields(datetime=S, country=S, resolutioncode=S, import_value=D, export_value=D),
                        ["datetime", "country"]),
}


def operator_feed(files: DataFrame, feed: str, with_landing: bool = False) -> Parsed:
    """One of the Belgian operator's array feeds (see :data:`OPERATOR_FEEDS`), latest landing winning per key."""
    element, key = OPERATOR_FEEDS[feed]
    return operator_series(files, f"elia/{feed}/", element, key, with_landing=with_landing)


GRID_LOAD_COLUMNS = ["datetime", "resolutioncode", "eliagridload"]


def grid_load(files: DataFrame) -> Parsed:
    """Grid load per instant from top-level JSON arrays; the latest landing wins, then the later element."""
    return operator_series(files, "elia/grid_load/", GRID_LOAD_ELEMENT, ["datetime"])


OUTAGE_ELEMENT = _fields(startdatetime=S, enddatetime=S, startoutagetstime=S, endoutagetstime=S,
                         productionunitname=S, uniteic=S, technicalpmax=D, availablepowerduringoutage=D,
                         outagereason=S, outagestatus=S, mrid=S, version=L, lastupdated=S)
OUTAGE_COLUMNS = ["feed", "mrid", "version", "startdatetime", "enddatetime", "startoutagetstime", "endoutagetstime",
                  "productionunitname", "uniteic", "technicalpmax", "availablepowerduringoutage", "outagereason",
                  "outagestatus", "lastupdated"]
OUTAGE_KEY = ["feed", "mrid", "version"]
OUTAGE_FEEDS = ("forced_outages", "planned_outages")
_OUTAGE_TIMES = ("startdatetime", "enddatetime", "startoutagetstime", "endoutagetstime", "lastupdated")


UNIT_ELEMENT = _fields(date=S, technicalunitname=S, unittype=S, technicalpmax=D, fueltypepublication=S)


def operator_units(files: DataFrame, prefix: str = "elia/generation_units/") -> Parsed:
    """Generating units listed per day in a ``results`` envelope; the latest landing wins per day and unit."""
    docs = parse_json_files(files, _fields(total_count=L, results=T.ArrayType(UNIT_ELEMENT)), prefix)
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.results").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    rows = (_usable(docs).select("path", "modification_time", F.posexplode("doc.results").alias("i", "e"))
            .select("path", "modification_time", "i", F.col("e.date").try_cast("date").alias("date"),
                    *[F.col(f"e.{n}").alias(n) for n in ("technicalunitname", "unittype", "technicalpmax",
                                                         "fueltypepublication")]))
    cols = ["date", "technicalunitname", "unittype", "technicalpmax", "fueltypepublication"]
    return Parsed(dedupe_landings(rows, ["date", "technicalunitname"], cols, ["i"], first_in_file=False),
                  _rejects(docs), docs)


def outages(files: DataFrame, feeds: Sequence[str] = OUTAGE_FEEDS, with_landing: bool = False) -> Parsed:
    """Outage messages, every version kept; the latest landing wins per ``(feed, mrid, version)``."""
    schema = _fields(total_count=L, results=T.ArrayType(OUTAGE_ELEMENT))
    parts = [parse_json_files(files, schema, f"elia/{f}/") for f in feeds]
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.results").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    exploded = _usable(docs).select("path", "modification_time", path_part(1).alias("feed"),
                                    F.posexplode("doc.results").alias("i", "e"))
    cols = [F.col("feed")] + [
        (to_instant(F.col(f"e.{c}")) if c in _OUTAGE_TIMES else F.col(f"e.{c}")).alias(c)
        for c in OUTAGE_COLUMNS[1:]]
    rows = exploded.select("path", "modification_time", "i", *cols)
    best = dedupe_landings(rows, OUTAGE_KEY, OUTAGE_COLUMNS, ["i"], first_in_file=False, with_landing=with_landing)
    return Parsed(best, _rejects(docs), docs)


# -- French operator -------------------------------------------------------

POINT = _fields(start_date=S, end_date=S, updated_date=S, value=D)
POINT_LONG = _fields(start_date=S, end_date=S, updated_date=S, value=L)


def _point_cols(value_type: str = "double") -> list[Column]:
    return [to_instant(F.col("v.start_date")).alias("start_date"), to_instant(F.col("v.end_date")).alias("end_date"),
            to_instant(F.col("v.updated_date")).alias("updated_date"), F.col("v.value").cast(value_type).alias("value")]


def _requested_days(folder: Column) -> tuple[Column, Column]:
    """First and last requested day from a ``START_END`` folder."""
    parts = F.split(folder, "_")
    return F.get(parts, 0).try_cast("date"), F.get(parts, 1).try_cast("date")


def _trim_to_days(rows: DataFrame, tz: str = "Europe/Paris", last_hour: int = 23) -> DataFrame:
    """Points from local midnight starting the first requested day to ``last_hour`` on the last, inclusive."""
    first, last = _requested_days(path_part(2))
    lower, upper, _ = local_day_bounds(first, last, F.lit(tz), last_hour)
    return rows.filter((F.col("start_date") >= lower) & (F.col("start_date") <= upper))


FLOW_SCHEMA = _fields(physical_flows=T.ArrayType(_fields(
    start_date=S, end_date=S, sender_country_name=S, receiver_country_name=S, values=T.ArrayType(POINT_LONG))))
FLOW_POINT_COLUMNS = ["path", "sender_country_name", "receiver_country_name", "start_date", "end_date",
                      "updated_date", "value"]


def rte_flow_points(files: DataFrame) -> Parsed:
    """One row per sender, receiver and point of the French physical-flow files, times in UTC."""
    docs = parse_json_files(files, FLOW_SCHEMA, "rte/physical_flows/")
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.physical_flows").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    flows = _usable(docs).select("path", "modification_time", F.posexplode("doc.physical_flows").alias("f_i", "f"))
    points = flows.select("path", "modification_time", "f_i", "f", F.posexplode("f.values").alias("v_i", "v"))
    rows = points.select("path", "modification_time", "f_i", "v_i",
                         F.col("f.sender_country_name").alias("sender_country_name"),
                         F.col("f.receiver_country_name").alias("receiver_country_name"), *_point_cols("bigint"))
    return Parsed(rows, _rejects(docs), docs)


UNIT_SCHEMA = _fields(actual_generations_per_unit=T.ArrayType(_fields(
    unit=_fields(name=S, eic_code=S, production_type=S), values=T.ArrayType(POINT_LONG))))
RTE_UNIT_COLUMNS = ["unit_code", "start_date", "production_type", "unit_name", "end_date", "updated_date", "value"]


def rte_unit_generation(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """French output per unit trimmed to the requested market days; also the keys repeated in a batch."""
    docs = parse_json_files(files, UNIT_SCHEMA, "rte/actual_generations_per_unit/")
    units = _usable(docs).select("path", "modification_time",
                                 F.posexplode("doc.actual_generations_per_unit").alias("u_i", "u"))
    points = units.select("path", "modification_time", "u_i", "u", F.posexplode("u.values").alias("v_i", "v"))
    rows = points.select("path", "modification_time", "u_i", "v_i",
                         F.col("u.unit.production_type").alias("production_type"),
                         F.col("u.unit.name").alias("unit_name"), F.col("u.unit.eic_code").alias("unit_code"),
                         *_point_cols("bigint"))
    trimmed = _trim_to_days(rows)
    repeats = (trimmed.groupBy("unit_code", "start_date").agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1))
    best = dedupe_landings(trimmed, ["unit_code", "start_date"], RTE_UNIT_COLUMNS, ["u_i", "v_i"], first_in_file=True)
    return Parsed(best, _rejects(docs), docs), repeats


def _series_values(files: DataFrame, prefix: str, array_field: str, series_fields: dict[str, T.DataType]) -> tuple[DataFrame, DataFrame]:
    schema = _fields(**{array_field: T.ArrayType(_fields(**series_fields, values=T.ArrayType(POINT)))})
    docs = parse_json_files(files, schema, prefix)
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col(f"doc.{array_field}").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    series = _usable(docs).select("path", "modification_time", F.posexplode(f"doc.{array_field}").alias("s_i", "s"))
    points = series.select("path", "modification_time", "s_i", "s", F.posexplode("s.values").alias("v_i", "v"))
    return docs, points


def rte_generation_by_type(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """French hourly generation per production type, the publisher's ``TOTAL`` series dropped."""
    docs, points = _series_values(files, "rte/actual_generations_per_production_type/",
                                  "actual_generations_per_production_type", {"production_type": S})
    rows = (points.filter(~F.coalesce(F.col("s.production_type") == "TOTAL", F.lit(False)))
            .select("path", "modification_time", "s_i", "v_i", F.col("s.production_type").alias("production_type"),
                    *_point_cols()))
    key = ["production_type", "start_date"]
    cols = ["production_type", "start_date", "end_date", "updated_date", "value"]
    return (Parsed(dedupe_landings(rows, key, cols, ["s_i", "v_i"], first_in_file=True), _rejects(docs), docs),
            repeated_in_file(rows, key))


def rte_generation_mix(files: DataFrame) -> tuple[Parsed, DataFrame, DataFrame]:
    """French quarter-hour generation per type and subtype, totals kept.

    Also returns the files with an empty array (no data) and the keys
    repeated within a file.
    """
    docs, points = _series_values(files, "rte/generation_mix_15min_time_scale/", "generation_mix_15min_time_scale",
                                  {"production_type": S, "production_subtype": S})
    rows = points.select("path", "modification_time", "s_i", "v_i",
                         F.col("s.production_type").alias("production_type"),
                         F.col("s.production_subtype").alias("production_subtype"), *_point_cols())
    key = ["production_type", "production_subtype", "start_date"]
    cols = [*key, "end_date", "updated_date", "value"]
    no_data = _usable(docs).filter(F.size("doc.generation_mix_15min_time_scale") == 0).select("path")
    return (Parsed(dedupe_landings(rows, key, cols, ["s_i", "v_i"], first_in_file=True), _rejects(docs), docs),
            no_data, repeated_in_file(rows, key))


def rte_consumption(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """Observed French consumption: only the first series of each short-term file counts."""
    docs, points = _series_values(files, "rte/short_term/", "short_term", {"type": S})
    rows = (points.filter(F.col("s_i") == 0)
            .select("path", "modification_time", "s_i", "v_i", F.lit("observed").alias("data_type"), *_point_cols()))
    cols = ["data_type", "start_date", "end_date", "updated_date", "value"]
    return (Parsed(dedupe_landings(rows, ["start_date"], cols, ["v_i"], first_in_file=True), _rejects(docs), docs),
            repeated_in_file(rows, ["start_date"]))


def rte_intraday_forecast(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """French intraday consumption forecast: the first series of type ``ID`` in each short-term file."""
    schema = _fields(short_term=T.ArrayType(_fields(type=S, values=T.ArrayType(POINT))))
    docs = parse_json_files(files, schema, "rte/short_term/")
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.short_term").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    intraday = F.get(F.filter("doc.short_term", lambda s: s["type"] == "ID"), 0)
    rows = (_usable(docs).select("path", "modification_time", F.posexplode(intraday["values"]).alias("v_i", "v"))
            .select("path", "modification_time", "v_i", F.lit("intraday_forecast").alias("data_type"), *_point_cols()))
    cols = ["data_type", "start_date", "end_date", "updated_date", "value"]
    return (Parsed(dedupe_landings(rows, ["start_date"], cols, ["v_i"], first_in_file=True), _rejects(docs), docs),
            repeated_in_file(rows, ["start_date"]))


def rte_consolidated_consumption(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """Consolidated French consumption, first series only, trimmed to the requested market days."""
    docs, points = _series_values(files, "rte/consolidated_power_consumption/", "consolidated_power_consumption",
                                  {"start_date": S, "end_date": S})
    rows = (points.filter(F.col("s_i") == 0)
            .select("path", "modification_time", "s_i", "v_i", *_point_cols()))
    trimmed = _trim_to_days(rows)
    cols = ["start_date", "end_date", "updated_date", "value"]
    return (Parsed(dedupe_landings(trimmed, ["start_date"], cols, ["v_i"], first_in_file=True), _rejects(docs), docs),
            repeated_in_file(trimmed, ["start_date"]))


# -- Spanish system operator -----------------------------------------------

INDICATOR_SCHEMA = _fields(indicator=_fields(
    id=T.IntegerType(), name=S, short_name=S, composited=T.BooleanType(), step_type=S, disaggregated=T.BooleanType(),
    values_updated_at=S,
    values=T.ArrayType(_fields(value=D, datetime=S, datetime_utc=S, geo_id=L, geo_name=S))))
INDICATOR_COLUMNS = ["indicator_id", "short_name", "geo_id", "geo_name", "for_date", "for_date_cet", "value",
                     "composited", "step_type", "disaggregated", "values_updated_at"]
INDICATOR_KEY = ["indicator_id", "geo_id", "for_date"]


def indicator_values(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """Indicator values per geography in UTC and Madrid wall-clock time; the last value in a file wins.

    Also returns the files without values (no data).
    """
    docs = parse_json_files(files, INDICATOR_SCHEMA, "esios/indicators/")
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.indicator").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    ok = _usable(docs)
    no_data = ok.filter(F.coalesce(F.size("doc.indicator.values"), F.lit(0)) <= 0).select("path")
    pts = ok.select("path", "modification_time", "doc.indicator", F.posexplode("doc.indicator.values").alias("i", "v"))
    rows = pts.select(
        "path", "modification_time", "i",
        F.col("indicator.id").alias("indicator_id"), F.col("indicator.short_name").alias("short_name"),
        F.col("v.geo_id").alias("geo_id"), F.col("v.geo_name").alias("geo_name"),
        to_instant(F.col("v.datetime_utc")).alias("for_date"), to_wall_clock(F.col("v.datetime")).alias("for_date_cet"),
        F.col("v.value").alias("value"), F.col("indicator.composited").alias("composited"),
        F.col("indicator.step_type").alias("step_type"), F.col("indicator.disaggregated").alias("disaggregated"),
        to_instant(F.col("indicator.values_updated_at")).alias("values_updated_at"))
    best = dedupe_landings(rows, INDICATOR_KEY, INDICATOR_COLUMNS, ["i"], first_in_file=False)
    return Parsed(best, _rejects(docs), docs), no_data


# -- Portuguese system operator --------------------------------------------

HYDRO_SCHEMA = _fields(series=T.ArrayType(_fields(name=S, data=T.ArrayType(D))))
# Hydro series names and the columns they fill; the unnamed series is pumping.
HYDRO_SERIES = {"small_hydro": "Small Hydro", "run_of_river": "Run-of-River", "reservoir": "Reservoirs"}
HYDRO_COLUMNS = ["for_date", "small_hydro", "run_of_river", "reservoir", "pumped_storage", "total_hydro"]


def hydro_production(files: DataFrame, step_minutes: int = 15) -> Parsed:
    """Hydro production per quarter-hour from parallel arrays, as wall-clock times of the folder's day.

    The named series are picked out of each file's array and read
    element by element in one narrow pass; pumping is made positive and
    the total leaves it out (0 when every part is NULL).
    """
    docs = parse_json_files(files, HYDRO_SCHEMA, "ren/hydro/")
    ok = _usable(docs)

    def data_of(name: str | None) -> Column:
        match = (lambda s: s["name"].isNull()) if name is None else (lambda s: s["name"] == name)
        return F.get(F.filter(F.col("doc.series"), match), 0)["data"]

    arrays = {col: data_of(name) for col, name in HYDRO_SERIES.items()}
    arrays["pumped_storage"] = data_of(None)
    sized = ok.select("path", "modification_time", path_part(2).alias("_day"),
                      *[a.alias(f"_{c}") for c, a in arrays.items()])
    n = F.greatest(*[F.coalesce(F.size(f"_{c}"), F.lit(0)) for c in arrays])
    idx = sized.select("*", F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("i"))
    day = F.to_timestamp_ntz(F.col("_day"), F.lit("yyyy-MM-dd"))
    parts = {c: F.get(F.col(f"_{c}"), F.col("i")) for c in arrays}
    total = sum((F.coalesce(parts[c], F.lit(0.0)) for c in HYDRO_SERIES), F.lit(0.0))
    rows = idx.select("path", "modification_time", "i",
                      F.timestamp_add("MINUTE", F.col("i") * step_minutes, day).alias("for_date"),
                      *[parts[c].alias(c) for c in HYDRO_SERIES],
                      F.abs(parts["pumped_storage"]).alias("pumped_storage"), total.alias("total_hydro"))
    return Parsed(dedupe_landings(rows, ["for_date"], HYDRO_COLUMNS, ["i"], first_in_file=False), _rejects(docs), docs)
