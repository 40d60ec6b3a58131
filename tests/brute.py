"""Plain-Python statements of the paging, flattening and first-hit rules, row by row.

Slow on purpose: they walk each term's pages in offset order exactly as the
rules are written, to check the distributed operators against.
"""

import json
import re
from datetime import datetime


def _body(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def accepted(pages):
    """pages: list of dicts with the search_pages columns.  Returns accepted page dicts with hits/total."""
    best = {}
    for p in pages:
        key = (p["run_id"], p["term_rank"], p["page_offset"])
        if key not in best or (p["fetched_at"], p["page_id"]) < (best[key]["fetched_at"], best[key]["page_id"]):
            best[key] = p
    out = []
    for run, term in sorted({(p["run_id"], p["term_rank"]) for p in pages}):
        offset = 0
        while True:
            page = best.get((run, term, offset))
            if page is None or page["status"] != 200:
                break
            body = _body(page["body"])
            hits = body.get("hits") if body else None
            if not isinstance(hits, list) or not hits:
                break
            total_obj = body.get("total")
            total = total_obj.get("value") if isinstance(total_obj, dict) else None
            out.append({**page, "hits": len(hits), "total": total})
            if offset + 100 >= (total if isinstance(total, int) else 0):
                break
            offset += 100
    return out


def _text(value):
    return value if isinstance(value, str) and value != "" else None


def _ts(value):
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", value):
        try:
            return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    return None


def _get(hit, *path):
    cur = hit
    for key in path:
        if not isinstance(cur, dict):
            return None
        cur = cur.get(key)
    return cur


def flatten(accepted_pages):
    rows = []
    for page in accepted_pages:
        for pos, hit in enumerate(_body(page["body"])["hits"]):
            flag = _get(hit, "experience_required")
            vac = _get(hit, "number_of_vacancies")
            rows.append(
                {
                    "run_id": page["run_id"], "term_rank": page["term_rank"], "page_offset": page["page_offset"],
                    "pos": pos, "search_term": page["search_term"],
                    "job_id": _text(_get(hit, "id")), "job_title": _text(_get(hit, "headline")),
                    "employer": _text(_get(hit, "employer", "name")),
                    "publication_date": _ts(_get(hit, "publication_date")),
                    "application_deadline": _ts(_get(hit, "application_deadline")),
                    "municipality": _text(_get(hit, "workplace_address", "municipality")),
                    "region": _text(_get(hit, "workplace_address", "region")),
                    "category": _text(_get(hit, "occupation", "label")),
                    "type": _text(_get(hit, "employment_type", "label")),
                    "hours": _text(_get(hit, "working_hours_type", "label")),
                    "experience": flag if isinstance(flag, bool) else None,
                    "number_of_vacancies": vac if isinstance(vac, int) and not isinstance(vac, bool) else None,
                    "description": _text(_get(hit, "description", "text")),
                }
            )
    return rows


def first_hits(rows):
    best = {}
    for r in rows:
        key = (r["run_id"], r["job_id"])
        order = (r["term_rank"], r["page_offset"], r["pos"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return [r for _, r in best.values()]
