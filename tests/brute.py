"""Plain-Python readings of landed files, written independently of the Spark jobs, to test them against."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import duckdb

UTC = dt.timezone.utc


def landed(root: str, prefix: str, table: str = "landed_files") -> list[tuple]:
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, modification_time, content FROM read_parquet('{root}/{table}.parquet') "
        f"WHERE starts_with(path, '{prefix}')").fetchall()


def _local(tag: str) -> str:
    return tag.split("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(el, name):
    c = _child(el, name)
    return None if c is None or c.text is None else c.text.strip()


def _instant(text: str) -> dt.datetime:
    text = text.strip().replace("Z", "+00:00")
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d[+-]\d\d:\d\d", text):
        text = text[:16] + ":00" + text[16:]
    return dt.datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)


def _minutes(res: str) -> int:
    m = re.fullmatch(r"PT(\d+)M", res)
    if m:
        return int(m.group(1))
    m = re.fullmatch(r"PT(\d+)H", res)
    return int(m.group(1)) * 60


def market_points(content: bytes, root_names, types, value_tag="quantity", strict=True):
    """(series element, period resolution, for_date, value, ordinal) or None for a lost file."""
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    if _local(root.tag) not in root_names or _text(root, "type") not in types:
        return None
    out = []
    try:
        for si, s in enumerate(_children(root, "TimeSeries")):
            for pi, p in enumerate(_children(s, "Period")):
                start = _instant(_text(_child(p, "timeInterval"), "start"))
                res = _text(p, "resolution")
                step = _minutes(res)
                for qi, q in enumerate(_children(p, "Point")):
                    pos = int(_text(q, "position"))
                    val = float(_text(q, value_tag))
                    out.append((s, res, start + dt.timedelta(minutes=step * (pos - 1)), val, (si, pi, qi)))
    except (TypeError, ValueError, AttributeError):
        if strict:
            return None
        raise
    return out


def latest(rows, key_of):
    """Latest landing per key: rows are (mtime, path, ordinal, record)."""
    best = {}
    for r in rows:
        k = key_of(r[3])
        if k not in best or (r[0], r[1], r[2]) > (best[k][0], best[k][1], best[k][2]):
            best[k] = r
    return [r[3] for r in best.values()]


def generation_batch(root: str) -> list[tuple]:
    rows = []
    for path, mtime, content in landed(root, "entsoe/generation_by_fuel/"):
        pts = market_points(content, ["GL_MarketDocument"], ["A75"])
        if not pts:
            continue
        for s, _, t, v, o in pts:
            zin, zout = _text(s, "inBiddingZone_Domain.mRID"), _text(s, "outBiddingZone_Domain.mRID")
            zone = zin or zout or "Unknown"
            flow = "generation" if zin else ("consumption" if zout else "unknown")
            psr = _text(_child(s, "MktPSRType"), "psrType")
            rows.append((mtime, path, o, (t, zone, psr, flow, v, _text(s, "quantity_Measure_Unit.name"), "A75")))
    return latest(rows, lambda r: (r[1], r[2], r[3], r[0]))


def zone_load_batch(root: str) -> list[tuple]:
    rows = []
    for path, mtime, content in landed(root, "entsoe/load/"):
        pts = market_points(content, ["GL_MarketDocument"], ["A65"])
        if not pts:
            continue
        for s, _, t, v, o in pts:
            rows.append((mtime, path, o, (t, _text(s, "outBiddingZone_Domain.mRID"), v, _text(s, "mRID"),
                                          _text(s, "businessType"), _text(s, "objectAggregation"),
                                          _text(s, "quantity_Measure_Unit.name"), _text(s, "curveType"))))
    return latest(rows, lambda r: (r[1], r[0]))


def price_batch(root: str) -> list[tuple]:
    rows = []
    for path, mtime, content in landed(root, "entsoe/prices/"):
        pts = market_points(content, ["Publication_MarketDocument"], ["A44"], value_tag="price.amount")
        if not pts:
            continue
        for s, res, t, v, o in pts:
            rows.append((mtime, path, o, (t, _text(s, "in_Domain.mRID"), f"{_minutes(res)}min", v,
                                          _text(s, "currency_Unit.name"), _text(s, "price_Measure_Unit.name"))))
    return latest(rows, lambda r: (r[1], r[2], r[0]))


def exchange_batch(root: str, feeds=("physical_flow", "da_comex", "da_total_comex"), table="landed_files") -> list[tuple]:
    rows = []
    for feed in feeds:
        for path, mtime, content in landed(root, f"entsoe/{feed}/", table):
            pts = market_points(content, ["Publication_MarketDocument"], ["A11", "A09", "A61"])
            if not pts:
                continue
            doc_type = _text(ET.fromstring(content), "type")
            for s, _, t, v, o in pts:
                zin = _text(s, "in_Domain.mRID") or _text(s, "inBiddingZone_Domain.mRID")
                zout = _text(s, "out_Domain.mRID") or _text(s, "outBiddingZone_Domain.mRID")
                rows.append((mtime, path, o, (t, zin, zout, v, _text(s, "quantity_Measure_Unit.name"), doc_type, feed)))
    return latest(rows, lambda r: (r[6], r[1], r[2], r[0]))


def unit_batch(root: str) -> list[tuple]:
    rows = []
    for path, mtime, content in landed(root, "entsoe/generation_by_unit/"):
        try:
            doc = ET.fromstring(content)
        except ET.ParseError:
            continue
        if _local(doc.tag) != "GL_MarketDocument" or _text(doc, "type") != "A73":
            continue
        for si, s in enumerate(_children(doc, "TimeSeries")):
            psr = _child(s, "MktPSRType")
            res_list = _children(psr, "PowerSystemResources") if psr is not None else []
            first = res_list[0] if res_list else None
            fields = [_text(s, "quantity_Measure_Unit.name"), _text(s, "inBiddingZone_Domain.mRID"),
                      _text(s, "registeredResource.mRID"), _text(s, "businessType"),
                      _text(psr, "psrType") if psr is not None else None,
                      _text(first, "mRID") if first is not None else None,
                      _text(first, "name") if first is not None else None]
            if any(f is None for f in fields):
                continue
            unit, domain, resource, business, psr_type, psr_mrid, psr_name = fields
            for pi, p in enumerate(_children(s, "Period")):
                ti = _child(p, "timeInterval")
                start = _text(ti, "start") if ti is not None else None
                res = _text(p, "resolution")
                if start is None or res is None:
                    continue
                for qi, q in enumerate(_children(p, "Point")):
                    try:
                        pos, val = int(_text(q, "position")), float(_text(q, "quantity"))
                    except (TypeError, ValueError):
                        continue
                    t = _instant(start) + dt.timedelta(minutes=_minutes(res) * (pos - 1))
                    rows.append((mtime, path, (-si, -pi, -qi),
                                 (t, resource, psr_mrid, val, unit, domain, psr_type, business, psr_name)))
    return latest(rows, lambda r: (r[0], r[1], r[2]))


def grid_load_batch(root: str) -> list[tuple]:
    rows = []
    for path, mtime, content in landed(root, "elia/grid_load/"):
        try:
            arr = json.loads(content)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            v = e.get("eliagridload")
            rows.append((mtime, path, i, (_instant(e["datetime"]), e.get("resolutioncode"),
                                          None if v is None else float(v))))
    return latest(rows, lambda r: r[0])


def _json_files(root, prefix):
    for path, mtime, content in landed(root, prefix):
        try:
            yield path, mtime, json.loads(content)
        except ValueError:
            continue


def _float(v):
    return None if v is None else float(v)


def rte_series_batch(root, prefix, field, key_fields, first_only=False, drop_total=False, trim=False):
    rows = []
    for path, mtime, doc in _json_files(root, prefix):
        series = doc.get(field) if isinstance(doc, dict) else None
        if series is None:
            continue
        if trim:
            first, last = path.split("/")[2].split("_")
            lo = _paris_bound(first, 0)
            hi = _paris_bound(last, 23)
        for si, s in enumerate(series):
            if first_only and si > 0:
                break
            if drop_total and s.get("production_type") == "TOTAL":
                continue
            for vi, v in enumerate(s.get("values") or []):
                start = _instant(v["start_date"])
                if trim and not (lo <= start <= hi):
                    continue
                rec = tuple(s.get(k) for k in key_fields) + (start, _instant(v["end_date"]),
                                                             _instant(v["updated_date"]), _float(v.get("value")))
                rows.append((mtime, path, (-si, -vi), rec))
    n = len(key_fields)
    return latest(rows, lambda r: r[: n + 1])


def _paris_bound(day: str, hour: int) -> dt.datetime:
    from zoneinfo import ZoneInfo
    local = dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=ZoneInfo("Europe/Paris"))
    return local.astimezone(UTC).replace(tzinfo=None)


def rte_unit_batch(root):
    rows = []
    for path, mtime, doc in _json_files(root, "rte/actual_generations_per_unit/"):
        first, last = path.split("/")[2].split("_")
        lo, hi = _paris_bound(first, 0), _paris_bound(last, 23)
        for ui, u in enumerate(doc.get("actual_generations_per_unit") or []):
            unit = u["unit"]
            for vi, v in enumerate(u.get("values") or []):
                start = _instant(v["start_date"])
                if not (lo <= start <= hi):
                    continue
                rows.append((mtime, path, (-ui, -vi), (unit.get("eic_code"), start, unit.get("production_type"),
                                                        unit.get("name"), _instant(v["end_date"]),
                                                        _instant(v["updated_date"]), v.get("value"))))
    return latest(rows, lambda r: (r[0], r[1]))


def french_flow_batch(root):
    rows = []
    for path, mtime, doc in _json_files(root, "rte/physical_flows/"):
        for fi, f in enumerate(doc.get("physical_flows") or []):
            for vi, v in enumerate(f.get("values") or []):
                rows.append((mtime, path, (-fi, -vi), (f["sender_country_name"], f["receiver_country_name"],
                                                        _instant(v["start_date"]), v.get("value"))))
    points = latest(rows, lambda r: (r[0], r[1], r[2]))
    out = {}
    for snd, rcv, start, value in points:
        if rcv == "France":
            out.setdefault((snd, start), [None, None])[0] = _float(value)
        elif snd == "France":
            out.setdefault((rcv, start), [None, None])[1] = _float(value)
    return [(k[0], k[1], i, e, None if i is None or e is None else i - e) for k, (i, e) in out.items()]


def outage_batch(root):
    rows = []
    times = ("startdatetime", "enddatetime", "startoutagetstime", "endoutagetstime")
    for feed in ("forced_outages", "planned_outages"):
        for path, mtime, doc in _json_files(root, f"elia/{feed}/"):
            for i, r in enumerate(doc.get("results") or []):
                rec = (feed, r.get("mrid"), r.get("version"), *[_instant(r[t]) if r.get(t) else None for t in times],
                       r.get("productionunitname"), r.get("uniteic"), _float(r.get("technicalpmax")),
                       _float(r.get("availablepowerduringoutage")), r.get("outagereason"), r.get("outagestatus"),
                       _instant(r["lastupdated"]) if r.get("lastupdated") else None)
                rows.append((mtime, path, i, rec))
    return latest(rows, lambda r: r[:3])


def indicator_batch(root):
    rows = []
    for path, mtime, doc in _json_files(root, "esios/indicators/"):
        ind = doc.get("indicator") or {}
        for i, v in enumerate(ind.get("values") or []):
            wall = dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d\d:\d\d)$", "", v["datetime"]))
            rows.append((mtime, path, i, (ind.get("id"), ind.get("short_name"), v.get("geo_id"), v.get("geo_name"),
                                          _instant(v["datetime_utc"]), wall, _float(v.get("value")),
                                          ind.get("composited"), ind.get("step_type"), ind.get("disaggregated"),
                                          _instant(ind["values_updated_at"]))))
    return latest(rows, lambda r: (r[0], r[2], r[4]))


def hydro_batch(root):
    rows = []
    names = {"Small Hydro": 0, "Run-of-River": 1, "Reservoirs": 2, None: 3}
    for path, mtime, doc in _json_files(root, "ren/hydro/"):
        day = dt.datetime.fromisoformat(path.split("/")[2])
        arrays = [None] * 4
        for s in doc.get("series") or []:
            k = names.get(s.get("name"), -1)
            if k >= 0 and arrays[k] is None:
                arrays[k] = s.get("data") or []
        n = max(len(a or []) for a in arrays)
        for i in range(n):
            vals = [a[i] if a is not None and i < len(a) else None for a in arrays]
            total = sum(v for v in vals[:3] if v is not None)
            rec = (day + dt.timedelta(minutes=15 * i), vals[0], vals[1], vals[2],
                   None if vals[3] is None else abs(vals[3]), float(total))
            rows.append((mtime, path, i, rec))
    return latest(rows, lambda r: r[0])


def marginal_batch(root):
    rows = []
    for path, mtime, content in landed(root, "omie/marginalpdbc/"):
        lines = [ln for ln in content.decode("latin-1").splitlines() if ln.strip()]
        for i, ln in enumerate(lines[1:-1]):
            f = ln.split(";")
            rows.append((mtime, path, i, (int(f[0]), int(f[1]), int(f[2]), int(f[3]), float(f[4]), float(f[5]))))
    return latest(rows, lambda r: r[:4])


def bid_detail_rows(root):
    out = []
    for path, _, content in landed(root, "omie/det/"):
        day = dt.datetime.strptime(re.search(r"det_(\d{8})", path).group(1), "%Y%m%d").date()
        lines = [ln for ln in re.split(r"\r?\n", content.decode("latin-1")) if ln != ""]
        for n, ln in enumerate(lines, 1):
            def cut(a, b):
                t = ln[a:b].strip()
                return t or None

            def num(t, kind):
                try:
                    return kind(t) if t is not None else None
                except ValueError:
                    return None
            out.append((path, n, day, cut(0, 7), num(cut(7, 10), int), num(cut(10, 12), int), num(cut(12, 14), int),
                        num(cut(31, 48), float), num(cut(48, 55), float), cut(55, 56), cut(56, 57)))
    return out


def bid_curve_rows(root):
    files = {}
    for path, mtime, content in landed(root, "omie/curva_pbc_uof/"):
        month = path.split("/")[2]
        lines = content.decode("latin-1").splitlines()[3:]
        for ln in lines:
            if not ln.strip():
                continue
            f = [x.strip() for x in ln.split(";")]
            if not f[5]:
                continue

            def es(t):
                return float(t.replace(".", "").replace(",", ".")) if t else None
            day = dt.datetime.strptime(f[1], "%d/%m/%Y").date()
            files.setdefault(day, {}).setdefault((mtime, path), []).append(
                (f"{month[:4]}-{month[4:]}-01", day, int(f[0]), f[2] or None, f[3] or None, f[4] or None,
                 es(f[5]), es(f[6]), f[7] or None))
    out = []
    for day, by_file in files.items():
        out.extend(by_file[max(by_file)])
    return out


def classify(root):
    """Feed, document type and status of every landed file, by plain-Python parsing."""
    import io
    import zipfile
    out = []
    for path, _, content in landed(root, ""):
        parts = path.split("/")
        feed = "/".join(parts[:2])
        doc_type, status = None, "rejected"
        if parts[0] == "entsoe":
            try:
                doc = ET.fromstring(content) if content else None
            except ET.ParseError:
                doc = None
            if doc is not None:
                doc_type = _text(doc, "type")
                if _local(doc.tag) == "Acknowledgement_MarketDocument":
                    status = "no_data"
                elif _local(doc.tag) in ("GL_MarketDocument", "Publication_MarketDocument"):
                    status = "ok"
        elif feed == "rte/eco2mix":
            try:
                zipfile.ZipFile(io.BytesIO(content)).infolist()
                status = "ok"
            except (zipfile.BadZipFile, ValueError):
                pass
        elif parts[0] in ("rte", "elia") or feed in ("esios/indicators", "ren/hydro"):
            try:
                json.loads(content)
                status = "ok"
            except ValueError:
                pass
        elif parts[0] == "omie" and content:
            status = "ok"
        out.append((path, feed, doc_type, status, len(content)))
    return out


def national_balance_batch(root):
    import io
    import zipfile
    from zoneinfo import ZoneInfo
    paris = ZoneInfo("Europe/Paris")

    def to_utc(wall):
        later = wall.replace(tzinfo=paris, fold=1)
        back = later.astimezone(UTC).astimezone(paris).replace(tzinfo=None)
        chosen = later if back == wall else wall.replace(tzinfo=paris, fold=0)
        return chosen.astimezone(UTC).replace(tzinfo=None)

    rows = []
    for path, mtime, content in landed(root, "rte/eco2mix/"):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            text = z.read(z.infolist()[0]).decode("cp1252")
        except (zipfile.BadZipFile, ValueError, IndexError):
            continue
        lines = text.split("\r\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for n, line in enumerate(lines[1:-1]):
            f = line.split("\t")
            if len(f) < 3 or f[2] == "":
                continue
            wall = dt.datetime.strptime(f"{f[2]} {f[3]}", "%Y-%m-%d %H:%M")
            vals = []
            for k in range(37):
                v = f[4 + k] if 4 + k < len(f) else None
                vals.append(None if v in (None, "", "ND", "-") else float(v))
            consumption = vals[0]
            order = (mtime, path, -(consumption if consumption is not None else float("inf")), -n)
            rows.append((order, (f[0], f[1], to_utc(wall), *vals)))
    best = {}
    for order, rec in rows:
        k = rec[:3]
        if k not in best or order > best[k][0]:
            best[k] = (order, rec)
    return [rec for _, rec in best.values()]


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _hour(t):
    return None if t is None else t.replace(minute=0, second=0, microsecond=0)


def net_exchanges(root: str, feed: str) -> list[tuple]:
    """What each zone sends another in an hour, less what it gets back; both ways round."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = dict(con.execute(f"SELECT code, name FROM read_parquet('{root}/areas.parquet')").fetchall())
    sent = {}
    for sender, receiver, t, value in con.execute(
            f"SELECT out_domain, in_domain, for_date AT TIME ZONE 'UTC', value "
            f"FROM read_parquet('{root}/border_exchanges.parquet') WHERE feed = ?", [feed]).fetchall():
        sent.setdefault((names.get(sender), names.get(receiver), _hour(t)), []).append(value)
    out = []
    for a, b, t in {k for a, b, t in sent for k in ((a, b, t), (b, a, t))}:
        there, back = _mean(sent.get((a, b, t), [])), _mean(sent.get((b, a, t), []))
        net = None if there is None and back is None else (there or 0.0) - (back or 0.0)
        out.append((feed, a, b, t, net))
    return out


def belgian_border_flows(root: str) -> list[tuple]:
    """Hourly mean of what leaves Belgium for each neighbour, both ways round."""
    neighbours = {"France": "FR", "Germany": "DE_LU", "Luxembourg": "DE_LU", "UnitedKingdom": "GB", "Netherlands": "NL"}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    hours = {}
    for t, area, flow in con.execute(
            f"SELECT datetime AT TIME ZONE 'UTC', controlarea, physicalflowatborder "
            f"FROM read_parquet('{root}/be_border_flow.parquet') WHERE resolutioncode = 'PT15M'").fetchall():
        hours.setdefault((neighbours.get(area), _hour(t)), {}).setdefault(t, []).append(flow)
    out = []
    for (zone, t), quarters in hours.items():
        totals = [sum(v for v in flows if v is not None) for flows in quarters.values() if any(v is not None for v in flows)]
        mean = _mean(totals)
        out += [("BE", zone, t, mean), (zone, "BE", t, None if mean is None else -mean)]
    return out


def reconciled_flows(root: str) -> list[tuple]:
    """First publisher's exchange where it has one, else the second's."""
    second = belgian_border_flows(root)
    by_key = {r[:3]: r[3] for r in second if None not in r[:3]}
    out, met = [], set()
    for _, a, b, t, value in net_exchanges(root, "physical_flow"):
        other = by_key.get((a, b, t))
        met.add((a, b, t))
        out.append((a, b, t, value, other, other if value is None else value, "elia" if value is None else "entsoe"))
    return out + [(*r[:3], None, r[3], r[3], "elia") for r in second if None in r[:3] or r[:3] not in met]


def positions(flows: list[tuple]) -> list[tuple]:
    """Minus the sum of each zone's hourly exports, from (zone, hour, export) rows."""
    groups = {}
    for zone, t, value in flows:
        groups.setdefault((zone, t), []).append(value)
    return [(*k, None if all(v is None for v in vs) else -sum(v for v in vs if v is not None)) for k, vs in groups.items()]


RECONCILED_GENERATION_COLUMNS = ["bidding_zone", "psr_type", "for_date", "entsoe", "elia_rt", "elia_da", "elia_rt_wind",
                                 "elia_rt_solar", "generation_mw", "generation_source"]


def reconciled_generation(net: list[tuple], aligned: list[tuple], order: dict, fill_gaps: bool) -> list[tuple]:
    """Belgian output per fuel: the first source with a value in the fuel's order, else the last one's name."""
    quarters = {}
    for psr, t, *sources in aligned:
        quarters.setdefault((psr, _hour(t)), []).append(sources)
    hourly = {k: [_mean(col) for col in zip(*rows)] for k, rows in quarters.items()}
    found, met = [], set()
    for psr, t, value in net:
        found.append((psr, t, [value, *(hourly.get((psr, t), [None] * 4) if psr is not None else [None] * 4)]))
        met.add((psr, t))
    if fill_gaps:
        found += [(psr, t, [None, *v]) for (psr, t), v in hourly.items() if psr is None or (psr, t) not in met]
    out = []
    for psr, t, values in found:
        named = dict(zip(RECONCILED_GENERATION_COLUMNS[3:8], values))
        source = next((s for s in order.get(psr, ()) if named[s] is not None), order[psr][-1] if psr in order else None)
        out.append(("BE", psr, t, *values, named.get(source), source))
    return out


ALIGNED_COLUMNS = ["psr_type", "for_date", "elia_rt_generation", "elia_da_generation", "elia_rt_wind", "elia_rt_solar"]


def stored(root: str, table: str, *columns: str) -> list[tuple]:
    """Rows of a stored table, with times as plain UTC values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT {', '.join(columns)} FROM read_parquet('{root}/{table}.parquet')").fetchall()
    return [tuple(v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r)
            for r in rows]


def _add(sums: dict, key, value) -> None:
    """Add a value to a key's sum, which stays None until there is one."""
    known = sums.setdefault(key, None)
    if value is not None:
        sums[key] = value + (known or 0.0)


def aligned_generation(root: str) -> list[tuple]:
    types = dict(stored(root, "local_fuel_map", "elia_fuel_code", "psr_type"))
    sources: list[dict] = [{}, {}, {}, {}]
    for place, (table, value) in enumerate((("be_generation", "generatedpower"),
                                            ("be_generation_da", "dayaheadgenerationschedule"))):
        for at, fuel, power, step in stored(root, table, "datetime", "fuelcode", value, "resolutioncode"):
            if step == "PT15M" and types.get(fuel):
                _add(sources[place], (types[fuel], at), power)
    for at, where, power, step in stored(root, "be_wind", "datetime", "offshoreonshore", "measured", "resolutioncode"):
        if step == "PT15M":
            for psr_type, kind in (("B18", "Offshore"), ("B19", "Onshore")):
                _add(sources[2], (psr_type, at), power if where == kind else None)
    for at, region, power, step in stored(root, "be_solar", "datetime", "region", "measured", "resolutioncode"):
        if step == "PT15M" and region == "Belgium":
            sources[3].setdefault(("B16", at), []).append(power)
    return [(*key, *(s.get(key) for s in sources[:3]), solar)
            for key in {key for s in sources for key in s} for solar in sources[3].get(key, [None])]
