"""Account linkage against a union-find over the same rows."""

import random

from riskgrid.plans import accounts
from tests.builders import data, session


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for r in rows:
        if r["user_id"] is None:
            continue
        find(("u", r["user_id"]))
        for kind in ("device_id", "ip_address"):
            if r[kind] is not None:
                union(("u", r["user_id"]), (kind, r[kind]))
    groups = {}
    for node in list(parent):
        if node[0] == "u":
            groups.setdefault(find(node), []).append(node[1])
    out = {}
    for members in groups.values():
        for u in members:
            out[u] = (min(members), len(members))
    return out


def test_linked_groups_match_union_find(spark):
    rnd = random.Random(3)
    rows = [session("S1", "U01", device_id="d1"), session("S2", "U02", device_id="d1", ip_address="ip1"),
            session("S3", "U03", ip_address="ip1"), session("S4", "U04", device_id="d2"),
            session("S5", "U05"), session("S6", None, device_id="d2"),
            session("S7", "U06", device_id="d3"), session("S8", "U07", device_id="d3")]
    # a chain U10 - U11 - ... - U29 through alternating devices and IPs
    for i in range(10, 29):
        key = {"device_id": f"c{i}"} if i % 2 else {"ip_address": f"cip{i}"}
        rows.append(session(f"C{i}a", f"U{i}", **key))
        rows.append(session(f"C{i}b", f"U{i + 1}", **key))
    # one device shared by very many accounts
    rows += [session(f"H{i}", f"V{i:03d}", device_id="hot", ip_address=f"h{rnd.randint(0, 5)}") for i in range(120)]
    d = data(spark, sessions=rows)
    got = {r.user_id: (r.group_id, r.group_size) for r in accounts.linked_account_groups(d.sessions).collect()}
    assert got == union_find_groups(rows)


def test_shared_devices_count_distinct_accounts(spark):
    rows = [session("S1", "U1", device_id="d1"), session("S2", "U1", device_id="d1"),
            session("S3", "U2", device_id="d2"), session("S4", "U3", device_id="d2"),
            session("S5", None, device_id="d2"), session("S6", "U4", device_id=None)]
    d = data(spark, sessions=rows)
    got = [(r.device_id, r.n_users, r.n_sessions) for r in accounts.shared_devices(d.sessions).collect()]
    assert got == [("d2", 2, 3)]
