"""The clustered copy of operations, pseudonyms, and persons in both rosters."""

import hashlib
import hmac

import pytest

from caseledger.plans import jobs, persons, pseudonyms
from caseledger.plans.registry import Registry

LOOKUPS = (["end_date"], ["incident_name"], ["agent_code", "agent_nr"])


def current_operations(spark, source):
    columns = Registry(spark, source).table("operation_finished").columns
    return jobs.operation_version_history(spark, source).where("valid_to IS NULL").select(*columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_lookup_skips_most_files(spark, folder, sf0001, odd_dir):
    source = sf0001 if folder == "sf0.001" else odd_dir
    stored = jobs.operations_clustered_layout(spark, source).collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in stored))) == sorted(map(str, map(tuple, current_operations(spark, source).collect())))
    files = {r.file_nr for r in stored}
    assert files == set(range(1, len(files) + 1))
    for key in LOOKUPS:
        ranges = {}
        for r in stored:
            for c in key:
                if r[c] is not None:
                    low, high = ranges.get((r.file_nr, c), (r[c], r[c]))
                    ranges[r.file_nr, c] = min(low, r[c]), max(high, r[c])
        values = {tuple(r[c] for c in key) for r in stored if all(r[c] is not None for c in key)}
        within = lambda f, c, v: (f, c) in ranges and ranges[f, c][0] <= v <= ranges[f, c][1]
        read = sum(all(within(f, c, v) for c, v in zip(key, value, strict=True)) for value in values for f in files)
        assert len(stored) < 1000 or read * 2 < len(values) * len(files), key


def test_published_ids_are_keyed_digests(spark, odd_dir):
    # The secrets are made up for the test.
    found = pseudonyms.pseudonymised_registry(spark, odd_dir, "open sesame").collect()
    digest = lambda role, code, nr, secret=b"open sesame": hmac.new(secret, f"{role}:{nr}:{code}".encode(), hashlib.sha256).hexdigest()
    rows = current_operations(spark, odd_dir).collect()
    assert sorted((r.code_name, r.agent_id, str(r.leader_id)) for r in found) == sorted(
        (r.code_name, digest("agent", r.agent_code, r.agent_nr), str(None if r.leader_code is None or r.leader_nr is None else digest("leader", r.leader_code, r.leader_nr)))
        for r in rows
    )
    store = Registry(spark, odd_dir).store
    reports = store.read("published/report")
    assert {"leader_id", "agent_id"} <= set(reports.columns)
    assert not {"title", "comment", "body", "leader_nr", "agent_code"} & set(reports.columns)
    assert reports.count() == store.read("report").count()
    one = spark.createDataFrame([("K", 7), (None, 7)], "agent_code string, agent_nr int")
    long = "x" * 100
    assert [r[0] for r in pseudonyms.pseudonymised(one, long).collect()] == [digest("agent", "K", 7, long.encode()), None]


def test_rare_names_in_both_rosters_are_one_person(spark):
    # Made-up people: 20 rare names are in both rosters, 3 of them mistyped, and one common name.
    letters = "abcdefghijklmnopqrstuvwxyz"
    name = lambda i: (letters[i % 26] * 3 + letters[i // 26] * 4, letters[i * 7 % 26] * 4 + letters[i % 11] * 3)
    leaders = [("L", i, *name(i)) for i in range(60)] + [("M", i, "Anna", "Berg") for i in range(30)]
    agents = [("A", i, *name(i)) for i in range(17)] + [("A", i, name(i)[0] + "x", name(i)[1].upper() + " ") for i in range(17, 20)]
    agents += [("B", i, *name(i)) for i in range(100, 300)] + [("C", i, "Anna", "Berg") for i in range(40)] + [("D", 1, None, "Berg")]
    schema = "code string, nr int, first_name string, last_name string"
    people = [spark.createDataFrame(rows * 2, schema) for rows in (leaders, agents)]
    found = persons.same_persons(*people, least=0.5).collect()
    assert sorted((r.leader_nr, r.agent_nr) for r in found if r.leader_code == "L" and r.agent_code == "A") == [(i, i) for i in range(20)]
    assert len(found) == 20 and all(0.5 <= r.probability <= 1 for r in found)
    assert persons.same_persons(people[0].limit(0), people[1]).count() == 0
