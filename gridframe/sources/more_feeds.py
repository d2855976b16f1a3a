"""Further publications: the plant registry (XML), French reservoir stocks, the Spanish indicator
catalogue and JSONP balances, Dutch JSON-LD utilisation, Portuguese CSV balances and capacities, and
capacity-allocation records.

Like the other sources, each job reads whole landed files, keeps their
order with ``posexplode`` and types values with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.functions import decode_code, strip_html, to_instant
from gridframe.operators.series import normalize_name
from gridframe.sources.json_feeds import POINT, _fields, _rejects, _usable, parse_json_files
from gridframe.sources.landed import Parsed, landing_order, path_part, text_of, under
from gridframe.sources.market_xml import parse_documents

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _landing(ordinal: str) -> Column:
    """The order under which the latest landing of a key wins, then the later element of its file."""
    return F.struct(*landing_order([F.col(ordinal)])).alias("landing")


# -- plant registry (A95) --------------------------------------------------

_MEASURE = _fields(_VALUE=S, _unit=S)
_UNIT = _fields(mRID=_fields(_VALUE=S, _codingScheme=S), name=S, nominalP=_MEASURE,
                **{"generatingUnit_PSRType.psrType": S})
PLANT_SCHEMA = T.StructType([
    T.StructField("type", S),
    T.StructField("TimeSeries", T.ArrayType(_fields(
        mRID=S, businessType=S, **{
            "implementation_DateAndOrTime.date": S, "registeredResource.name": S, "registeredResource.mRID": S,
            "registeredResource.location.name": S, "biddingZone_Domain.mRID": S},
        Provider_MarketParticipant=_fields(mRID=S), ControlArea_Domain=_fields(mRID=S),
        MktPSRType=_fields(psrType=S, **{
            "production_PowerSystemResources.highVoltageLimit": _MEASURE,
            "nominalIP_PowerSystemResources.nominalP": _MEASURE,
            "GeneratingUnit_PowerSystemResources": T.ArrayType(_UNIT)})))),
    T.StructField("_corrupt_record", S),
])
PLANT_COLUMNS = ["resource_mrid", "implementation_date", "mrid", "business_type", "resource_name", "location",
                 "bidding_zone", "provider_participant", "control_area_domain", "psr_type", "voltage_limit",
                 "voltage_unit", "nominal_power", "power_unit", "unit_count", "total_unit_power", "unit_names",
                 "unit_details"]


def plant_registry(files: DataFrame, prefix: str = "entsoe/production_units/") -> tuple[Parsed, DataFrame]:
    """Versioned plants with their generating units, keyed by resource and implementation date.

    A series missing a required attribute, or holding a unit without name,
    power or type, is skipped and reported.  Unit count, total unit power
    and unit names are NULL for a plant listing no units.  ``landing`` orders
    the versions of one key.
    """
    docs = parse_documents(under(files, prefix), PLANT_SCHEMA, ["Configuration_MarketDocument", "GL_MarketDocument"],
                           ["A95"], value_field=None)
    series = (docs.filter(F.col("reason").isNull())
              .select("path", "modification_time", F.posexplode("doc.TimeSeries").alias("s_i", "s")))
    s = F.col("s")
    psr = s["MktPSRType"]
    units = psr["GeneratingUnit_PowerSystemResources"]
    details = F.transform(units, lambda u: F.struct(
        u["name"].alias("name"), u["mRID"]["_VALUE"].alias("mrid"), u["mRID"]["_codingScheme"].alias("mrid_coding_scheme"),
        u["nominalP"]["_VALUE"].try_cast("double").alias("nominal_power"), u["nominalP"]["_unit"].alias("power_unit"),
        u["generatingUnit_PSRType.psrType"].alias("psr_type")))
    has_units = F.coalesce(F.size(units), F.lit(0)) > 0
    required = {
        "mrid": s["mRID"], "business_type": s["businessType"],
        "implementation_date": s["implementation_DateAndOrTime.date"], "resource_name": s["registeredResource.name"],
        "resource_mrid": s["registeredResource.mRID"], "location": s["registeredResource.location.name"],
        "bidding_zone": s["biddingZone_Domain.mRID"], "control_area_domain": s["ControlArea_Domain"]["mRID"],
    }
    bad_unit = F.coalesce(F.exists(details, lambda u: u["name"].isNull() | u["nominal_power"].isNull()
                                   | u["psr_type"].isNull()), F.lit(False))
    missing = F.array_compact(F.array(*[F.when(c.isNull(), F.lit(n)) for n, c in required.items()],
                                      F.when(psr.isNotNull() & psr["psrType"].isNull(), F.lit("psr_type")),
                                      F.when(bad_unit, F.lit("generating_unit"))))
    flat = series.select("path", "modification_time", "s_i", s.alias("s"), details.alias("_details"), has_units.alias("_has_units"),
                         missing.alias("_missing"))
    skipped = (flat.filter(F.size("_missing") > 0)
               .select("path", F.col("s_i").alias("series_index"),
                       F.concat(F.lit("missing "), F.array_join("_missing", ", ")).alias("reason")))
    d = F.col("_details")
    rows = flat.filter(F.size("_missing") == 0).select(
        required["resource_mrid"].alias("resource_mrid"),
        F.to_timestamp(required["implementation_date"]).alias("implementation_date"),
        required["mrid"].alias("mrid"), required["business_type"].alias("business_type"),
        required["resource_name"].alias("resource_name"), required["location"].alias("location"),
        required["bidding_zone"].alias("bidding_zone"), s["Provider_MarketParticipant"]["mRID"].alias("provider_participant"),
        required["control_area_domain"].alias("control_area_domain"), psr["psrType"].alias("psr_type"),
        psr["production_PowerSystemResources.highVoltageLimit"]["_VALUE"].try_cast("double").alias("voltage_limit"),
        psr["production_PowerSystemResources.highVoltageLimit"]["_unit"].alias("voltage_unit"),
        psr["nominalIP_PowerSystemResources.nominalP"]["_VALUE"].try_cast("double").alias("nominal_power"),
        psr["nominalIP_PowerSystemResources.nominalP"]["_unit"].alias("power_unit"),
        F.when(F.col("_has_units"), F.size(d)).alias("unit_count"),
        F.when(F.col("_has_units"), F.aggregate(d, F.lit(0.0), lambda acc, u: acc + u["nominal_power"])).alias("total_unit_power"),
        F.when(F.col("_has_units"), F.transform(d, lambda u: u["name"])).alias("unit_names"),
        F.when(F.col("_has_units"), d).alias("unit_details"), _landing("s_i"))
    return Parsed(rows, _rejects(docs), docs), skipped


# -- French reservoir stocks -----------------------------------------------

def water_reserves(files: DataFrame) -> Parsed:
    """Reservoir stock intervals with typed timestamps."""
    docs = parse_json_files(files, _fields(water_reserves=_fields(values=T.ArrayType(POINT))), "rte/water_reserves/")
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.water_reserves.values").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    rows = (_usable(docs).select("path", "modification_time", F.posexplode("doc.water_reserves.values").alias("i", "v"))
            .select(to_instant(F.col("v.start_date")).alias("start_date"), to_instant(F.col("v.end_date")).alias("end_date"),
                    to_instant(F.col("v.updated_date")).alias("updated_date"), F.col("v.value").alias("value"), _landing("i")))
    return Parsed(rows, _rejects(docs), docs)


# -- Spanish system operator -----------------------------------------------

def indicator_catalog(files: DataFrame, prefix: str = "esios/catalog/") -> Parsed:
    """Indicator ids and names, markup stripped from descriptions."""
    schema = _fields(indicators=T.ArrayType(_fields(id=T.IntegerType(), name=S, short_name=S, description=S)))
    docs = parse_json_files(files, schema, prefix)
    rows = (_usable(docs).select("path", "modification_time", F.posexplode("doc.indicators").alias("i", "e"))
            .select("e.id", "e.name", "e.short_name", strip_html(F.col("e.description")).alias("description"),
                    _landing("i")))
    return Parsed(rows, _rejects(docs), docs)


def daily_balances(files: DataFrame, prefix: str = "ree/balances/") -> Parsed:
    """Daily balances from JSONP ``null({...});``: the repeated autumn hour rows (``A``/``B``) are dropped.

    Measures are kept as a map from name to value, since the publisher adds
    measures without notice.  The request is tagged with the day and system
    named by the path's third and fourth folders.  ``ts`` stays Madrid
    wall-clock time.
    """
    text = F.regexp_replace(F.regexp_replace(text_of("content"), r"^\s*null\(", ""), r"\);\s*$", "")
    picked = under(files, prefix).select("path", "modification_time", text.alias("_t"))
    schema = _fields(valoresHorariosGeneracion=T.ArrayType(T.MapType(S, S)))
    docs = picked.select("path", "modification_time", F.from_json("_t", schema).alias("doc"))
    rejects = docs.filter(F.col("doc.valoresHorariosGeneracion").isNull()).select("path", F.lit("malformed_json").alias("reason"))
    rows = (docs.filter(F.col("doc.valoresHorariosGeneracion").isNotNull())
            .select("path", "modification_time", F.posexplode("doc.valoresHorariosGeneracion").alias("i", "m"))
            .filter(~F.col("m")["ts"].rlike("[AB]"))
            .select(F.col("m")["ts"].try_cast("timestamp_ntz").alias("ts"),
                    F.transform_values(F.map_filter("m", lambda k, v: k != "ts"), lambda k, v: v.try_cast("double")).alias("measures"),
                    path_part(3).alias("requested_system"), path_part(2).try_cast("date").alias("requested_date"),
                    _landing("i")))
    return Parsed(rows, rejects)


# -- Dutch generation (JSON-LD) --------------------------------------------

# Codes of the Dutch energy-data API and their names.  Id 35 names two wind
# parks; the first one is taken.
NED_CLASSIFICATIONS = {1: "FORECAST", 2: "CURRENT", 3: "BACKCAST"}
NED_GRANULARITIES = {3: "TEN_MIN", 4: "FIFTEEN_MIN", 5: "HOUR", 6: "DAY", 7: "MONTH", 8: "YEAR"}
NED_TIME_ZONES = {0: "UTC", 1: "CET"}
NED_ACTIVITIES = {1: "GENERATION", 2: "CONSUMPTION"}
NED_TYPES = {
    0: "ALL", 1: "WIND", 2: "SOLAR", 3: "BIOGAS", 4: "HEATPUMP", 8: "COFIRING", 9: "GEOTHERMAL", 10: "OTHER",
    11: "WASTE", 12: "BIOOIL", 13: "BIOMASS", 14: "WOOD", 17: "WIND_OFFSHORE", 18: "FOSSIL_GAS_POWER",
    19: "FOSSIL_HARD_COAL", 20: "NUCLEAR", 21: "WASTE_POWER", 22: "WIND_OFFSHORE_B", 23: "NATURAL_GAS",
    24: "BIOMETHANE", 25: "BIOMASS_POWER", 26: "OTHER_POWER", 27: "ELECTRICITY_MIX", 28: "GAS_MIX",
    31: "GAS_DISTRIBUTION", 35: "WKK_TOTAL", 50: "SOLAR_THERMAL", 51: "WIND_OFFSHORE_C",
    53: "INDUSTRIAL_CONSUMERS_GAS_COMBINATION", 54: "INDUSTRIAL_CONSUMERS_POWER_GAS_COMBINATION",
    55: "LOCAL_DISTRIBUTION_COMPANIES_COMBINATION", 56: "ALL_CONSUMING_GAS",
}
NED_POINTS = {
    0: "NETHERLANDS", 1: "GRONINGEN", 2: "FRIESLAND", 3: "DRENTHE", 4: "OVERRIJSEL", 5: "FLEVOLAND",
    6: "GELDERLAND", 7: "UTRECHT", 8: "NOORD_HOLLAND", 9: "ZUID_HOLLAND", 10: "ZEELAND", 11: "NOORD_BRABANT",
    12: "LIMBURG", 14: "OFFSHORE", 28: "WINDPARK_LUCHTERDUINEN", 29: "WINDPARK_PRINCESS_AMALIA",
    30: "WINDPARK_EGMOND_AAN_ZEE", 31: "WINDPARK_GEMINI", 33: "WINDPARK_BORSELE_I_II",
    34: "WINDPARK_BORSELE_III_IV", 35: "WINDPARK_HOLLANDSE_KUST_ZUID",
}
UTILIZATION_COLUMNS = ["row_id", "point", "type", "granularity", "activity", "classification", "capacity", "volume",
                       "percentage", "emission", "emissionfactor", "validfrom", "validto", "lastupdate", "timezone"]


def _decode_uri(col: str, prefix: str, names: dict[int, str]) -> Column:
    return decode_code(F.col(col), {str(k): v for k, v in names.items()}, prefix=prefix, keep_unknown=True)


def dutch_utilization(files: DataFrame, prefix: str = "ned/utilizations/") -> Parsed:
    """Dutch generation by type from ``hydra:member`` rows, six URI codes decoded; unknown codes keep their digits."""
    member = _fields(id=L, point=S, type=S, granularity=S, granularitytimezone=S, activity=S, classification=S,
                     capacity=D, volume=D, percentage=D, emission=D, emissionfactor=D, validfrom=S, validto=S,
                     lastupdate=S)
    docs = parse_json_files(files, _fields(**{"hydra:member": T.ArrayType(member)}), prefix)
    m = (_usable(docs).select("path", "modification_time", F.posexplode(F.col("doc")["hydra:member"]).alias("i", "e"))
         .select("path", "modification_time", "i", "e.*"))
    rows = m.select(
        F.col("id").alias("row_id"),
        _decode_uri("point", "/v1/points/", NED_POINTS).alias("point"),
        _decode_uri("type", "/v1/types/", NED_TYPES).alias("type"),
        _decode_uri("granularity", "/v1/granularities/", NED_GRANULARITIES).alias("granularity"),
        _decode_uri("activity", "/v1/activities/", NED_ACTIVITIES).alias("activity"),
        _decode_uri("classification", "/v1/classifications/", NED_CLASSIFICATIONS).alias("classification"),
        "capacity", "volume", "percentage", "emission", "emissionfactor", "validfrom", "validto", "lastupdate",
        _decode_uri("granularitytimezone", "/v1/granularity_time_zones/", NED_TIME_ZONES).alias("timezone"),
        _landing("i"))
    return Parsed(rows, _rejects(docs), docs)


# -- Portuguese system operator (CSV) --------------------------------------

def _csv_lines(files: DataFrame, prefix: str, skip: int) -> DataFrame:
    lines = F.split(text_of("content"), r"\r?\n")
    body = F.filter(F.slice(lines, skip + 1, F.greatest(F.size(lines) - skip, F.lit(0))), lambda l: F.trim(l) != "")
    return under(files, prefix).select("path", "modification_time", F.posexplode(body).alias("line", "_l"))


def _field(k: int) -> Column:
    v = F.trim(F.get(F.split(F.col("_l"), ";"), k))
    return F.when(v != "", v)


def _day_from_path() -> Column:
    return path_part(2).try_cast("date")


def power_balance(files: DataFrame, prefix: str = "ren/power_balance/") -> DataFrame:
    """Quarter-hour power balance: two preamble lines, a header normalised to snake case, 13 measures."""
    picked = under(files, prefix)
    lines = F.split(text_of("content"), r"\r?\n")
    header = F.get(lines, 2)
    body = F.filter(F.slice(lines, 4, F.greatest(F.size(lines) - 3, F.lit(0))), lambda l: F.trim(l) != "")
    rows = picked.select("path", "modification_time", F.split(header, ";").alias("_h"), F.posexplode(body).alias("line", "_l"))
    cells = F.split(F.col("_l"), ";")
    names = F.transform(F.col("_h"), lambda h: F.lower(F.regexp_replace(F.replace(F.trim(h), F.lit(" - "), F.lit(" ")), " ", "_")))
    pairs = F.map_from_arrays(F.slice(names, 2, 1 << 20), F.transform(F.slice(cells, 2, 1 << 20), lambda v: F.trim(v).try_cast("double")))
    return rows.select("path", "line", F.trim(F.get(cells, 0)).alias("date_and_time"), pairs.alias("measures"),
                       _landing("line"))


# Hydro types of the water balance file, in column order.
WATER_BALANCE_TYPES = ("reservoir", "run_of_river", "small_hydro", "total_hydro")


def water_balance(files: DataFrame, prefix: str = "ren/water_balance/") -> DataFrame:
    """Daily water balance melted to one row per field and hydro type; the ``[%]`` row is dropped."""
    rows = _csv_lines(files, prefix, 1).filter(F.coalesce(_field(0), F.lit("")) != "[%]")
    melted = F.array(*[F.struct(F.lit(t).alias("hydro_type"), _field(k + 1).try_cast("double").alias("value"))
                       for k, t in enumerate(WATER_BALANCE_TYPES)])
    return rows.select(_field(0).alias("field"), _day_from_path().alias("for_day"), _landing("line"), F.inline(melted))


def capacities(files: DataFrame, prefix: str = "ren/capacities/") -> DataFrame:
    """Daily capacity per technology; the peak columns are dropped."""
    rows = _csv_lines(files, prefix, 1)
    return rows.select(_day_from_path().alias("for_day"), _field(0).alias("field"),
                       _field(1).try_cast("double").alias("capacity"), _landing("line"))


# -- capacity-allocation records -------------------------------------------

# A text value that reads as a timestamp.
TIMESTAMP_LIKE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def allocation_records(files: DataFrame, prefix: str = "jao/") -> Parsed:
    """Records of the allocation feeds as ``(feed, id, fields, landing)``.

    ``fields`` maps every field name to its value with the type the JSON
    gives it, so feeds can add fields freely; :func:`type_records` turns
    them into typed columns.
    """
    docs = parse_json_files(files, _fields(data=T.ArrayType(T.MapType(S, T.VariantType()))), prefix)
    docs = docs.withColumn("reason", F.when(F.col("reason").isNull() & F.col("doc.data").isNull(),
                                            F.lit("unexpected_shape")).otherwise(F.col("reason")))
    rows = (_usable(docs).select("path", "modification_time", F.posexplode("doc.data").alias("position", "fields"))
            .select(path_part(1).alias("feed"), F.try_variant_get(F.col("fields")["id"], "$", "bigint").alias("id"),
                    "fields", _landing("position")))
    return Parsed(rows, _rejects(docs), docs)


def record_columns(records: DataFrame) -> list[tuple[str, str]]:
    """Each field's name and type, found in one aggregation pass over all values.

    A field is ``timestamp`` if any of its texts looks like one, ``double``
    if every value is a JSON number, else ``string`` (JSON text for nested
    values).  The result has one small row per field name; these names are
    the columns of the stored table, so the driver has to know them.
    """
    kv = (records.select(F.explode("fields").alias("k", "v"))
          .select("k", F.schema_of_variant("v").alias("kind"), F.try_variant_get("v", "$", "string").alias("text")))
    is_time = (F.col("kind") == "STRING") & F.col("text").rlike(TIMESTAMP_LIKE)
    is_num = F.col("kind").rlike("^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    stats = kv.groupBy("k").agg(F.bool_or(F.coalesce(is_time, F.lit(False))).alias("ts"),
                                F.bool_and(F.coalesce(is_num, F.lit(True))).alias("num")).collect()
    return sorted((r["k"], "timestamp" if r["ts"] else ("double" if r["num"] else "string")) for r in stats)


def type_records(records: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``feed``, ``id`` and one column per field, typed as :func:`record_columns` found; names in snake case."""
    cols = [F.col("feed"), F.col("id")]
    for name, kind in columns:
        if name == "id":
            continue
        value = F.col("fields")[name]
        text = F.try_variant_get(value, "$", "string")
        typed = {"timestamp": to_instant(text), "double": F.try_variant_get(value, "$", "double"), "string": text}[kind]
        cols.append(typed.alias(normalize_name(name)))
    return records.select(*cols)
