"""Graph and hierarchy reports against plain-Python walks over the odd tables.

These reports have no SQL form (they follow links to any depth), so each is
checked against a direct sequential version of its rule: walking every
employee's management chain one link at a time, and union-find over the
persons that share a normalized e-mail or phone.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal

import pytest

from martlake.plans import customers, workforce
from martlake.sources.tables import Tables


@pytest.fixture(scope="module")
def staff_rows(spark, odd_dir):
    rows = Tables(spark, odd_dir).staff.select("employee_id", "manager_id", "salary").distinct().collect()
    return {r.employee_id: r for r in rows}


def walk(staff: dict, start: int) -> tuple[list[int], str]:
    """The existing employees on the chain from ``start`` upward, and how the chain stops."""
    seen = [start]
    cur = start
    while True:
        m = staff[cur].manager_id
        if m is None:
            return seen, "ok"
        if m not in staff:
            return seen, "broken"
        if m in seen:
            return seen, "cycle"
        seen.append(m)
        cur = m


def test_management_chain_matches_walk(spark, odd_dir, staff_rows):
    got = {r.employee_id: (r.depth, r.top_id, r.status)
           for r in workforce.management_chain_job(spark, odd_dir).collect()}
    want = {}
    for e in staff_rows:
        chain, status = walk(staff_rows, e)
        want[e] = (len(chain) - 1, chain[-1], status)
    assert got == want
    assert {s for _, _, s in want.values()} >= {"ok", "broken"}


def test_reporting_paths_match_walk(spark, odd_dir, staff_rows):
    got = {r.employee_id: (r.path, r.levels) for r in workforce.staff_reporting_paths_job(spark, odd_dir).collect()}
    want = {}
    for e in staff_rows:
        chain, status = walk(staff_rows, e)
        want[e] = (None, None) if status == "cycle" else ("/".join(str(x) for x in reversed(chain)), len(chain))
    assert got == want


def test_subtree_payroll_matches_walk(spark, odd_dir, staff_rows):
    got = {r.employee_id: (r.headcount, r.salary_total)
           for r in workforce.org_subtree_payroll_job(spark, odd_dir).collect()}
    heads = {e: 0 for e in staff_rows}
    pay = {e: Decimal(0) for e in staff_rows}
    for e, row in staff_rows.items():
        for boss in set(walk(staff_rows, e)[0]):
            heads[boss] += 1
            pay[boss] += row.salary if row.salary is not None else Decimal(0)
    assert {e: h for e, (h, _) in got.items()} == heads
    assert {e: Decimal(t) for e, (_, t) in got.items()} == pay


def _email_key(e):
    if e is None:
        return None
    k = unicodedata.normalize("NFC", e.strip()).lower()
    return k or None


def _phone_key(p):
    if p is None:
        return None
    d = re.sub(r"\D", "", p)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) >= 7 else None


def test_identity_clusters_match_union_find(spark, odd_dir):
    persons = Tables(spark, odd_dir).persons.select("person_id", "email", "phone").collect()
    parent = {p.person_id: p.person_id for p in persons}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of = {}
    for p in persons:
        for key in (("e", _email_key(p.email)), ("p", _phone_key(p.phone))):
            if key[1] is None:
                continue
            other = first_of.setdefault(key, p.person_id)
            a, b = find(other), find(p.person_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    want = {pid: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for pid in g}
    got = {r.person_id: (r.cluster_id, r.cluster_size)
           for r in customers.person_identity_clusters_job(spark, odd_dir).collect()}
    assert want and got == want
