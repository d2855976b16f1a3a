"""Pan-European market documents (XML): generation, load, exchanges, prices, units and plants.

A document is ``root -> type, TimeSeries[] -> Period[] -> Point[]``.  Each
job parses whole documents with ``from_xml`` under a narrow schema whose
leaves are text, so one bad number never nulls a whole series; values are
typed afterwards with ``try_cast``.  Series, periods and points are
flattened with ``posexplode`` so every row keeps its place in the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.functions import point_time, resolution_label, resolution_minutes, to_instant
from gridframe.operators.series import latest_per_key
from gridframe.sources.landed import NO_DATA_ROOT, SERIES_END, Parsed, landing_order, path_part, root_tag, text_of, under

S = T.StringType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names] + [T.StructField(k, v) for k, v in nested.items()])


def document_schema(series_fields: Sequence[str], point_fields: Sequence[str] = ("position", "quantity"),
                    psr: bool = False, resources: bool = False) -> T.StructType:
    """Schema of a market document keeping only the named series and point fields."""
    point = _struct(*point_fields)
    period = T.StructType([T.StructField("timeInterval", _struct("start", "end")),
                           T.StructField("resolution", S),
                           T.StructField("Point", T.ArrayType(point))])
    extra: dict[str, T.DataType] = {}
    if psr:
        psr_fields = {"PowerSystemResources": T.ArrayType(_struct("mRID", "name"))} if resources else {}
        extra["MktPSRType"] = _struct("psrType", **psr_fields)
    series = _struct(*series_fields, **extra, Period=T.ArrayType(period))
    return T.StructType([T.StructField("type", S), T.StructField("TimeSeries", T.ArrayType(series)),
                         T.StructField("_corrupt_record", S)])


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _bad_period(value_field: str):
    def check(p: Column) -> Column:
        bad_point = _any(p["Point"], lambda q: q["position"].try_cast("int").isNull()
                         | q[value_field].try_cast("double").isNull())
        return (to_instant(p["timeInterval"]["start"]).isNull() | resolution_minutes(p["resolution"]).isNull()
                | bad_point)
    return check


def parse_documents(files: DataFrame, schema: T.StructType, roots: Sequence[str], types: Sequence[str],
                    value_field: str | None = "quantity") -> DataFrame:
    """Parse documents and tell each one's fate.

    Returns ``path, modification_time, doc_type, doc, reason`` where
    ``reason`` is NULL for a usable document and otherwise ``empty``,
    ``malformed_xml``, ``no_data``, ``unexpected_root``, ``unexpected_type``
    or ``bad_point`` (with ``value_field``, any point lacking a numeric
    position or value, or any period without a start or resolution, loses
    the whole file).

    Rows of :func:`gridframe.sources.landed.landed_series` give one row per
    series, with its place in ``series_at``.
    """
    if "series_at" in files.columns:
        return _parse_series(files, schema, roots, types, value_field)
    text = text_of("content")
    doc = F.from_xml(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = files.select("path", "modification_time", text.alias("_text"), doc.alias("doc"))
    root = root_tag(F.col("_text"))
    d = F.col("doc")
    reason = (F.when(F.length("_text") == 0, F.lit("empty"))
              .when(d["_corrupt_record"].isNotNull() | root.isNull(), F.lit("malformed_xml"))
              .when(root == NO_DATA_ROOT, F.lit("no_data"))
              .when(~root.isin(*roots), F.lit("unexpected_root"))
              .when(~F.coalesce(d["type"].isin(*types), F.lit(False)), F.lit("unexpected_type")))
    if value_field is not None:
        bad = _any(d["TimeSeries"], lambda s: _any(s["Period"], _bad_period(value_field)))
        reason = reason.when(bad, F.lit("bad_point"))
    return parsed.select("path", "modification_time", d["type"].alias("doc_type"), "doc", reason.alias("reason"))


def _parse_series(parts: DataFrame, schema: T.StructType, roots: Sequence[str], types: Sequence[str],
                  value_field: str | None) -> DataFrame:
    """As ``parse_documents``, for documents that come in parts.

    What stands around the series of a document is a small document of its own,
    which tells root, type and whether the end is missing.
    """
    element = T.StructType([*schema["TimeSeries"].dataType.elementType.fields, T.StructField("_corrupt_record", S)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    cut = parts.select("path", "modification_time", "series_at", text_of("content").alias("_text")).withColumn(
        "_at", F.instr("_text", "<TimeSeries")).select(
        "path", "modification_time", "series_at",
        F.when(F.col("_at") > 0, F.expr("substring(_text, 1, _at - 1)")).otherwise(F.col("_text")).alias("around"),
        F.when(F.col("_at") > 0, F.from_xml(F.concat(F.expr("substring(_text, _at)"), F.lit(SERIES_END)), element, options)).alias("s"))
    broken = F.col("s._corrupt_record").isNotNull()
    bad = _any(F.col("s.Period"), _bad_period(value_field)) if value_field is not None else F.lit(False)
    ends = cut.groupBy("path").agg(
        F.min_by("around", "series_at").alias("head"), F.max_by("around", "series_at").alias("tail"), F.count(F.lit(1)).alias("parts"),
        F.bool_or(broken).alias("broken"), F.bool_or(bad).alias("bad"))
    frame = parse_documents(
        ends.select("path", F.lit(None).cast("timestamp").alias("modification_time"),
                    F.when(F.col("parts") > 1, F.concat("head", "tail")).otherwise(F.col("head")).alias("content")),
        T.StructType([f for f in schema.fields if f.name != "TimeSeries"]), roots, types, None).drop("doc", "modification_time")
    reason = (F.when(F.col("reason").isin("empty", "malformed_xml"), F.col("reason")).when(F.col("broken"), F.lit("malformed_xml"))
              .when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("bad"), F.lit("bad_point")))
    fates = frame.join(ends.select("path", "broken", "bad"), "path").select("path", "doc_type", reason.alias("reason"))
    series = F.when(F.col("s").isNotNull(), F.array(F.col("s").dropFields("_corrupt_record"))).alias("TimeSeries")
    return cut.join(fates, "path").select("path", "modification_time", "doc_type", F.struct(series).alias("doc"), "reason", "series_at")


def _rejects(docs: DataFrame) -> DataFrame:
    rejected = docs.filter(F.col("reason").isNotNull()).select("path", "reason")
    return rejected.distinct() if "series_at" in docs.columns else rejected


def explode_points(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per series, period and point of the usable documents.

    Columns: ``path, modification_time, doc_type, *keep, s, p, q`` (series,
    period and point structs), ``for_date`` and the ordinals ``s_i, p_i,
    q_i``.  ``for_date`` is the period start plus resolution times
    (position - 1); only listed positions give rows and gaps stay gaps.
    """
    base = ["path", "modification_time", "doc_type", *keep]
    place = [F.col("series_at").alias("s_i")] if "series_at" in docs.columns else []
    s = docs.filter(F.col("reason").isNull()).select(*base, *place, F.posexplode("doc.TimeSeries").alias("_i" if place else "s_i", "s"))
    p = s.select(*base, "s_i", "s", F.posexplode("s.Period").alias("p_i", "p"))
    q = p.select(*base, "s_i", "s", "p_i", "p", F.posexplode("p.Point").alias("q_i", "q"))
    start = to_instant(F.col("p.timeInterval.start"))
    minutes = resolution_minutes(F.col("p.resolution"))
    return q.withColumn("for_date", point_time(start, minutes, F.col("q.position").try_cast("int")))


def _ordinal() -> list[Column]:
    return [F.col("s_i"), F.col("p_i"), F.col("q_i")]


def _dedupe(rows: DataFrame, key: Sequence[str], columns: Sequence[str], first_in_file: bool = False,
            with_landing: bool = False) -> DataFrame:
    """Latest landing per key (then greatest path, then document order) -- one row per key.

    With ``with_landing`` the winning order is kept as a ``landing`` struct,
    so later loads can compare against what is stored.
    """
    order = landing_order(_ordinal(), first_in_file=first_in_file)
    tagged = rows.select(*columns, *[o.alias(f"_ord{i}") for i, o in enumerate(order)])
    ords = [F.col(f"_ord{i}") for i in range(len(order))]
    best = latest_per_key(tagged, key, ords)
    return best.select(*columns, *([F.struct(*ords).alias("landing")] if with_landing else []))


def _s(name: str) -> Column:
    return F.col("s")[name]


# -- generation by fuel (A75) ----------------------------------------------

GENERATION_SERIES = ("inBiddingZone_Domain.mRID", "outBiddingZone_Domain.mRID", "quantity_Measure_Unit.name")
GENERATION_COLUMNS = ["for_date", "bidding_zone", "psr_type", "flow_type", "generation_mw", "unit", "doc_type"]
GENERATION_KEY = ["bidding_zone", "psr_type", "flow_type", "for_date"]


def generation_by_fuel(files: DataFrame, dedupe: bool = True, with_landing: bool = False) -> Parsed:
    """Generation and own consumption per zone, production type and interval.

    A series with an in-zone is generation in that zone, else one with an
    out-zone is consumption there, else it is ``unknown`` in zone
    ``Unknown``.  With ``dedupe`` the latest landing wins per key.
    """
    docs = parse_documents(under(files, "entsoe/generation_by_fuel/"),
                           document_schema(GENERATION_SERIES, psr=True), ["GL_MarketDocument"], ["A75"])
    pts = explode_points(docs)
    in_zone, out_zone = _s("inBiddingZone_Domain.mRID"), _s("outBiddingZone_Domain.mRID")
    rows = pts.select(
        "path", "modification_time", "s_i", "p_i", "q_i", "for_date",
        F.coalesce(in_zone, out_zone, F.lit("Unknown")).alias("bidding_zone"),
        F.col("s.MktPSRType.psrType").alias("psr_type"),
        F.when(in_zone.isNotNull(), F.lit("generation")).when(out_zone.isNotNull(), F.lit("consumption"))
        .otherwise(F.lit("unknown")).alias("flow_type"),
        F.col("q.quantity").try_cast("double").alias("generation_mw"),
        _s("quantity_Measure_Unit.name").alias("unit"), "doc_type")
    out = (_dedupe(rows, GENERATION_KEY, GENERATION_COLUMNS, with_landing=with_landing) if dedupe
           else rows.select(*GENERATION_COLUMNS))
    return Parsed(out, _rejects(docs), docs)


# -- total load (A65) ------------------------------------------------------

LOAD_SERIES = ("mRID", "businessType", "objectAggregation", "outBiddingZone_Domain.mRID",
               "quantity_Measure_Unit.name", "curveType")
LOAD_COLUMNS = ["for_date", "out_bidding_zone_mrid", "load_mw", "mrid", "business_type", "object_aggregation",
                "quantity_measure_unit", "curve_type"]
LOAD_KEY = ["out_bidding_zone_mrid", "for_date"]


def _load_points(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every point of the usable load documents with its place, and the parsed documents."""
    docs = parse_documents(under(files, "entsoe/load/"), document_schema(LOAD_SERIES),
                           ["GL_MarketDocument"], ["A65"])
    pts = explode_points(docs)
    rows = pts.select(
        "path", "modification_time", "s_i", "p_i", "q_i", "for_date",
        _s("outBiddingZone_Domain.mRID").alias("out_bidding_zone_mrid"),
        F.col("q.quantity").try_cast("double").alias("load_mw"),
        _s("mRID").alias("mrid"), _s("businessType").alias("business_type"),
        _s("objectAggregation").alias("object_aggregation"),
        _s("quantity_Measure_Unit.name").alias("quantity_measure_unit"), _s("curveType").alias("curve_type"))
    return rows, docs


def zone_load(files: DataFrame, dedupe: bool = True, with_landing: bool = False) -> Parsed:
    """Total load per zone and interval with its series attributes; acknowledgements give no rows."""
    rows, docs = _load_points(files)
    out = (_dedupe(rows, LOAD_KEY, LOAD_COLUMNS, with_landing=with_landing) if dedupe
           else rows.select(*LOAD_COLUMNS))
    return Parsed(out, _rejects(docs), docs)


def load_reports(files: DataFrame) -> DataFrame:
    """What each landing said about a zone's load: one row per zone, interval and landing time."""
    key = [*LOAD_KEY, "modification_time"]
    return _dedupe(_load_points(files)[0], key, [*key, "load_mw"])


# -- cross-border exchanges (A11, A09, A61) --------------------------------

EXCHANGE_FEEDS = ("physical_flow", "da_comex", "da_total_comex")
EXCHANGE_TYPES = ("A11", "A09", "A61")
EXCHANGE_SERIES = ("in_Domain.mRID", "out_Domain.mRID", "inBiddingZone_Domain.mRID", "outBiddingZone_Domain.mRID",
                   "quantity_Measure_Unit.name")
EXCHANGE_COLUMNS = ["for_date", "in_domain", "out_domain", "value", "unit", "doc_type", "feed"]
EXCHANGE_KEY = ["feed", "in_domain", "out_domain", "for_date"]


def cross_border_exchanges(files: DataFrame, feeds: Sequence[str] = EXCHANGE_FEEDS, dedupe: bool = True,
                           with_landing: bool = False) -> Parsed:
    """Physical flows and scheduled exchanges; the feed is the path's second folder.

    Domain tags fall back to the bidding-zone tags; the unit is optional.
    """
    picked = under(files, *[f"entsoe/{f}/" for f in feeds])
    docs = parse_documents(picked, document_schema(EXCHANGE_SERIES), ["Publication_MarketDocument"], EXCHANGE_TYPES)
    docs = docs.withColumn("feed", path_part(1))
    pts = explode_points(docs, keep=["feed"])
    rows = pts.select(
        "path", "modification_time", "s_i", "p_i", "q_i", "for_date", "feed", "doc_type",
        F.coalesce(_s("in_Domain.mRID"), _s("inBiddingZone_Domain.mRID")).alias("in_domain"),
        F.coalesce(_s("out_Domain.mRID"), _s("outBiddingZone_Domain.mRID")).alias("out_domain"),
        F.col("q.quantity").try_cast("double").alias("value"),
        _s("quantity_Measure_Unit.name").alias("unit"))
    out = (_dedupe(rows, EXCHANGE_KEY, EXCHANGE_COLUMNS, with_landing=with_landing) if dedupe
           else rows.select(*EXCHANGE_COLUMNS))
    return Parsed(out, _rejects(docs), docs)


# -- day-ahead prices (A44) ------------------------------------------------

PRICE_SERIES = ("in_Domain.mRID", "currency_Unit.name", "price_Measure_Unit.name")
PRICE_COLUMNS = ["for_date", "bidding_zone", "resolution", "price", "currency", "unit"]
PRICE_KEY = ["bidding_zone", "resolution", "for_date"]


def day_ahead_prices(files: DataFrame, dedupe: bool = True, with_landing: bool = False) -> Parsed:
    """Day-ahead prices per zone, keeping each resolution (``60min``, ``15min``) as its own key."""
    docs = parse_documents(under(files, "entsoe/prices/"),
                           document_schema(PRICE_SERIES, point_fields=("position", "price.amount")),
                           ["Publication_MarketDocument"], ["A44"], value_field="price.amount")
    pts = explode_points(docs)
    rows = pts.select(
        "path", "modification_time", "s_i", "p_i", "q_i", "for_date",
        _s("in_Domain.mRID").alias("bidding_zone"),
        resolution_label(F.col("p.resolution")).alias("resolution"),
        F.col("q")["price.amount"].try_cast("double").alias("price"),
        _s("currency_Unit.name").alias("currency"), _s("price_Measure_Unit.name").alias("unit"))
    out = (_dedupe(rows, PRICE_KEY, PRICE_COLUMNS, with_landing=with_landing) if dedupe
           else rows.select(*PRICE_COLUMNS))
    return Parsed(out, _rejects(docs), docs)


# -- generation per unit (A73) ---------------------------------------------

UNIT_SERIES = ("inBiddingZone_Domain.mRID", "registeredResource.mRID", "businessType", "quantity_Measure_Unit.name")
UNIT_COLUMNS = ["for_date", "registered_resource", "psr_mrid", "value", "unit", "domain", "psr_type",
                "business_type", "psr_name"]
UNIT_KEY = ["for_date", "registered_resource", "psr_mrid"]


def generation_by_unit(files: DataFrame) -> tuple[Parsed, DataFrame]:
    """Output per generating unit; incomplete series, periods and points are skipped one by one.

    A series needs a unit, an in-zone, a registered resource, a business
    type, a production type and a first power-system resource with id and
    name.  A period needs a start and a resolution; a point a position and
    a numeric quantity.  Returns the parsed rows and rejected files, and a
    table of skipped series ``(path, series_index, reason)``.
    Skipped series are told by their number, so whole files are needed.
    """
    if "series_at" in files.columns:
        raise ValueError("generation per unit reads whole files")
    docs = parse_documents(under(files, "entsoe/generation_by_unit/"),
                           document_schema(UNIT_SERIES, psr=True, resources=True),
                           ["GL_MarketDocument"], ["A73"], value_field=None)
    first_res = F.get(F.col("s.MktPSRType.PowerSystemResources"), 0)
    needed = {
        "unit": _s("quantity_Measure_Unit.name"), "domain": _s("inBiddingZone_Domain.mRID"),
        "registered_resource": _s("registeredResource.mRID"), "business_type": _s("businessType"),
        "psr_type": F.col("s.MktPSRType.psrType"), "psr_mrid": first_res["mRID"], "psr_name": first_res["name"],
    }
    series = (docs.filter(F.col("reason").isNull())
              .select("path", "modification_time", F.posexplode("doc.TimeSeries").alias("s_i", "s"))
              .select("path", "modification_time", "s_i", "s", *[c.alias(n) for n, c in needed.items()]))
    missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in needed]))
    skipped = (series.filter(F.size(missing) > 0)
               .select("path", F.col("s_i").alias("series_index"),
                       F.concat(F.lit("missing "), F.array_join(missing, ", ")).alias("reason")))
    good = series.filter(F.size(missing) == 0)
    periods = (good.select(*[c for c in good.columns], F.posexplode("s.Period").alias("p_i", "p"))
               .withColumn("_start", to_instant(F.col("p.timeInterval.start")))
               .withColumn("_minutes", resolution_minutes(F.col("p.resolution")))
               .filter(F.col("_start").isNotNull() & F.col("_minutes").isNotNull()))
    points = (periods.select("*", F.posexplode("p.Point").alias("q_i", "q"))
              .withColumn("_pos", F.col("q.position").try_cast("int"))
              .withColumn("value", F.col("q.quantity").try_cast("double"))
              .filter(F.col("_pos").isNotNull() & F.col("value").isNotNull())
              .withColumn("for_date", point_time(F.col("_start"), F.col("_minutes"), F.col("_pos"))))
    rows = points.select("path", "modification_time", "s_i", "p_i", "q_i", *UNIT_COLUMNS)
    out = _dedupe(rows, UNIT_KEY, UNIT_COLUMNS, first_in_file=True)
    return Parsed(out, _rejects(docs), docs), skipped


def no_data_files(files: DataFrame, prefix: str) -> DataFrame:
    """Acknowledgement ("no data") documents under ``prefix``."""
    text = text_of("content")
    return under(files, prefix).filter(root_tag(text) == NO_DATA_ROOT).select("path")
