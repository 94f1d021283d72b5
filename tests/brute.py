"""Plain-Python versions of the landed-input readers, row by row, for comparison.

They follow the documented rules directly (json, zipfile and ElementTree),
with no Spark involved, so they are slow and only suited to sample tables.
"""

from __future__ import annotations

import io
import json
import math
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

NS = "http://www.irs.gov/efile"
STATES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
    "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR"
).split()


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def canon(v) -> str | None:
    if v is None:
        return None
    s = re.sub(r"[\s-]", "", str(v))
    if not s.isdigit() or not s.isascii():
        return None
    return str(int(s)).zfill(9)


def _int_code(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
            return None
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def _text(v) -> str:
    if v is None or v == "":
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def search_results(root: str) -> list[tuple]:
    seen = {}
    for r in rows(root, "search_pages"):
        seen.setdefault(r["response_id"], r)
    pages: dict = {}
    for r in seen.values():
        if r["state"] in STATES:
            pages.setdefault((r["crawl_id"], r["state"]), {})[r["page"]] = r
    out = []
    for (crawl, state), by_page in pages.items():
        p = 0
        while p in by_page:
            r = by_page[p]
            try:
                body = json.loads(r["body"]) if r["http_status"] == 200 and r["body"] else None
            except ValueError:
                body = None
            if not isinstance(body, dict):
                break
            orgs = body.get("organizations") or []
            if not orgs:
                break
            for i, o in enumerate(orgs):
                name = o.get("name") if o.get("name") not in (None, "") else o.get("strname")
                major_raw = o.get("ntee_major")
                major_ok = not (isinstance(major_raw, str) and major_raw != ""
                                and not re.fullmatch(r"\s*[+-]?\d+\s*", major_raw))
                major = _int_code(major_raw)
                row = {
                    "ein": canon(o.get("ein")),
                    "name": _text(name)[:500],
                    "state": _text(o.get("state")),
                    "zipcode": _text(o.get("zipcode")),
                    "ntee_code": _text(o.get("ntee_code")),
                    "ntee_major": major if major != 0 else None,
                    "asset_cd": _int_code(o.get("asset_cd")),
                }
                reason = None
                if row["ein"] is None:
                    reason = "ein"
                elif not major_ok:
                    reason = "ntee_major"
                elif len(row["state"]) > 2 or len(row["zipcode"]) > 10 or len(row["ntee_code"]) > 10:
                    reason = "length"
                out.append((crawl, state, p, i, row["ein"], row["name"], row["state"], row["ntee_code"],
                            row["ntee_major"], row["asset_cd"], reason))
            if len(orgs) < 25:
                break
            p += 1
    return out


def _amount(v):
    if isinstance(v, bool):
        return int(v)
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if math.isnan(f) or math.isinf(f):
        return None
    return int(f)


def filing_documents(root: str) -> list[tuple]:
    seen = {}
    for r in rows(root, "org_documents"):
        seen.setdefault(r["request_id"], r)
    out = []
    for r in seen.values():
        if r["http_status"] != 200 or not r["body"]:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        elems = body.get("filings_with_data") if isinstance(body, dict) else None
        if not isinstance(elems, list):
            continue
        for i, f in enumerate(elems):
            tp = f.get("tax_prd")
            tax_prd = "" if tp in (None, "", 0) else _text(tp)
            infinite = any(
                isinstance(f.get(k), (int, float, str)) and _is_inf(f.get(k))
                for k in ("totrevenue", "totfuncexpns", "totassetsend", "totliabend", "netassetsend")
            )
            reason = None
            if not re.fullmatch(r"[0-9]{6}", tax_prd):
                reason = "tax_prd"
            elif infinite:
                reason = "infinite"
            out.append((r["request_id"], i, canon(r["ein"]), tax_prd, _amount(f.get("totrevenue")),
                        _amount(f.get("totassetsend")), _int_code(f.get("noemployees"))
                        if not isinstance(f.get("noemployees"), str) or
                        re.fullmatch(r"\s*[+-]?\d+\s*", f.get("noemployees")) else None, reason))
    return out


def _is_inf(v) -> bool:
    try:
        return math.isinf(float(v))
    except (TypeError, ValueError):
        return False


ARCHIVE = re.compile(r"(?:^|/)([0-9]{4})_TEOS_XML_([0-9A-Za-z]+)\.zip$")


def return_officers(root: str) -> tuple[list[tuple], list[tuple]]:
    """(index rows, officer rows) of the selected archives."""
    index, people = [], []
    suffixes = [f"{i:02d}A" for i in range(1, 11)]
    for a in rows(root, "return_archives"):
        m = ARCHIVE.search(a["path"])
        if not m or int(m.group(1)) not in (2023, 2024, 2025) or m.group(2) not in suffixes:
            continue
        if a["length"] > 400 * 1024 * 1024:
            continue
        zf = zipfile.ZipFile(io.BytesIO(a["content"]))
        for mi, info in enumerate(i for i in zf.infolist() if not i.is_dir()):
            data = zf.read(info)
            status, ein, year, groups = "ok", None, None, None
            try:
                data.decode("utf-8")
            except UnicodeDecodeError:
                status = "utf8"
            root_el = None
            if status == "ok":
                try:
                    root_el = ET.fromstring(data)
                except ET.ParseError:
                    status = "xml"
            if root_el is not None:
                if not root_el.tag.startswith("{" + NS + "}"):
                    status = "namespace"
                ns = root_el.tag[1:].split("}")[0]

                def q(t, ns=ns):
                    return "{%s}%s" % (ns, t)

                e = root_el.find(f"{q('ReturnHeader')}/{q('Filer')}/{q('EIN')}")
                t = root_el.find(f"{q('ReturnHeader')}/{q('TaxPeriodEndDt')}")
                ein = canon(e.text) if e is not None else None
                txt = (t.text or "").strip() if t is not None else ""
                year = int(txt[:4]) if re.fullmatch(r"[0-9]{4}", txt[:4]) else None
                if status == "ok" and (ein is None or year is None):
                    status = "header"
                grps = root_el.findall(f"{q('ReturnData')}/{q('IRS990')}/{q('Form990PartVIISectionAGrp')}")
                named = [g for g in grps if (g.findtext(q("PersonNm")) or "") != ""]
                groups = sum(1 for g in named if g.findtext(q("PersonNm")).strip() != "") if status == "ok" else None
                if status == "ok":
                    try:
                        rows_ = []
                        for gi, g in enumerate(named):
                            def val(tag):
                                return g.findtext(q(tag))
                            rows_.append((a["path"], info.filename, gi, ein, year, val("PersonNm").strip(),
                                          (val("TitleTxt") or "").strip(),
                                          int(val("ReportableCompFromOrgAmt") or 0),
                                          int(val("ReportableCompFromRltdOrgAmt") or 0),
                                          int(val("OtherCompensationAmt") or 0),
                                          float(val("AverageHoursPerWeekRt") or 0),
                                          val("OfficerInd") == "X", val("KeyEmployeeInd") == "X"))
                        people.extend(rows_)
                    except ValueError:
                        pass
            index.append((a["path"], mi, info.filename, status, ein if status != "utf8" and status != "xml"
                          else None, year if status not in ("utf8", "xml") else None, groups))
    return index, people
