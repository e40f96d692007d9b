"""Tests for contact identity resolution. All records are synthetic, with deliberately corrupted names."""

import random
from collections import defaultdict
from itertools import combinations

from sitebeacon.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from sitebeacon.session import settings
from sitebeacon.sites.identities import (
    investigator_identity_resolution,
    registration_identities,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    count_shuffled_rows,
    write_sources,
)


def contact(person_id, event_source, first_name, last_name):
    columns = ("person_id", "event_source", "first_name", "last_name", "person_role")
    return dict(
        zip(columns, (person_id, event_source, first_name, last_name, "CONTACT"))
    )


def collect_identity_groups(identities_df):
    groups = defaultdict(set)
    for row in identities_df.collect():
        groups[row.identity_id].add(
            (row.person_id, row.event_source, row.first_name, row.last_name)
        )
    return {frozenset(group) for group in groups.values()}


def test_identity_resolution_applies_each_match_rule(spark, tmp_path):
    expected_groups = [
        {
            (1, "MA", "Ilva", "Torsméd"),
            (1, "IMPACT", "I.", "TORSMED "),
            (1, None, None, "Torsmed"),
        },
        {(2, "MA", "Oren", "Quillbach"), (2, "IMPACT", "O.", "Quilbach")},
        {
            (3, "MA", "Pia", "Alder"),
            (3, "IMPACT", "P.", "Alder"),
            (3, "IMPACT", "P.", "Birchwood"),
        },
        {(4, "MA", "Ruta", "Elmsk"), (4, "IMPACT", "Ruta", "Norvane")},
        {(5, "MA", "Sven", "Oakhollow")},
        {(5, "IMPACT", "Tilde", "Marrowby")},
        {(6, "MA", "Anno", "Kest")},
        {(6, "IMPACT", "Brit", "Kest")},
        {(7, "MA", "Udo", "Fennick"), (8, "IMPACT", "Udo", "Fennick")},
        {(9, "MA", "Udo", "Fennick")},
        {(10, "MA", "John", "Miller"), (10, "IMPACT", "J.", "Miller")},
        {(10, "MA", "Anna", "Miller")},
        {(10, None, None, "Miller")},
    ]
    sites = [
        (7, "MA", "S7", "North Clinic"),
        (8, "IMPACT", "S8", "/NORTH CLINIC"),
        (9, "MA", "S9", "South Clinic"),
    ]
    source = write_sources(
        tmp_path,
        persons=[contact(*record) for group in expected_groups for record in group] * 2,
        site_history=[
            {"int_pi_id": pi, "event_source": system, "int_site_id": site}
            for pi, system, site, _ in sites
        ],
        site_master=[
            *({"int_site_id": site, "facility_name": name} for *_, site, name in sites),
            {
                "int_site_id": "S4",
                "pi_int_id": 4,
                "pi_first_name": "Ruta",
                "pi_last_name": "Elmsk",
            },
        ],
    )
    identities_df = investigator_identity_resolution(spark, source)
    assert collect_identity_groups(identities_df) == set(
        map(frozenset, expected_groups)
    )
    assert set(collect_sorted(identities_df.filter("id_is_reused"), "person_id")) == {
        (5,),
        (6,),
        (10,),
    }
    assert set(
        collect_sorted(
            identities_df.filter("person_id <= 4"), "canonical_name", "identity_records"
        )
    ) == {
        ("Torsméd, Ilva", 3),
        ("Quillbach, Oren", 2),
        ("Alder, Pia", 3),
        ("Elmsk, Ruta", 2),
    }


def test_registrations_with_new_ids_resolve_to_main_person_id(spark, tmp_path):
    cases = [
        (1, "I.", "Torsmed", "S1", 1, "known"),
        (101, "Ilva", "TORSMDE", "S1", 1, "duplicate"),
        (102, "Ilva", "Torsmed", "S2", 1, "duplicate"),
        (103, "Ilva", "Birchwood", "S1", 1, "duplicate"),
        (104, "Ilva", "Torsmed", "S3", 104, "newcomer"),
        (105, "Oren", "Torsmed", "S1", 105, "newcomer"),
        (107, "Pia", "Alder", "S3", 107, "newcomer"),
        (106, "P.", "Aldder", "S3", 107, "duplicate"),
        (108, "Anno", "Kest", "S3", 108, "newcomer"),
        (109, "Arvid", "Kest", "S3", 109, "newcomer"),
        (110, "A.", "Kest", "S3", 110, "newcomer"),
    ]
    columns = ("person_id", "first_name", "last_name", "int_site_id")
    facilities = {"S1": "North Clinic", "S2": "NORTH CLINIC", "S3": "South Clinic"}
    source = write_sources(
        tmp_path,
        persons=[contact(1, "MA", "Ilva", "Torsmed")],
        site_history=[{"int_pi_id": 1, "event_source": "MA", "int_site_id": "S1"}],
        site_master=[
            {"int_site_id": site, "facility_name": name}
            for site, name in facilities.items()
        ],
        contact_registrations=[
            dict(zip(columns, case), registered_on=f"2025-01-{i:02}")
            for i, case in enumerate(cases, 1)
        ],
    )
    actual = collect_sorted(
        registration_identities(spark, source), *columns, "main_person_id", "status"
    )
    assert actual == sorted(cases)


def test_precision_and_recall_against_ground_truth(spark, tmp_path):
    rng = random.Random(5)

    def generate_name(num_syllables):
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(num_syllables)
        ).title()

    true_groups = []
    for person_id in range(1000):
        first, last = generate_name(2), generate_name(4)
        typo_index = rng.randrange(len(last))
        misspelt = last[:typo_index] + last[typo_index + 1 :]
        variants = [
            (first, last.upper()),
            (f"{first[0]}.", last),
            (None, misspelt),
            (first, generate_name(4)),
        ]
        true_groups.append([(person_id, "MA", first, last)])
        if rng.random() < 0.2:
            true_groups.append(
                [(person_id, "IMPACT", generate_name(2), generate_name(4))]
            )
        else:
            true_groups[-1].append((person_id, "IMPACT", *rng.choice(variants)))
    source = write_sources(
        tmp_path,
        persons=[contact(*record) for group in true_groups for record in group],
    )

    true_pairs, predicted_pairs = (
        {frozenset(pair) for group in groups for pair in combinations(group, 2)}
        for groups in (
            true_groups,
            collect_identity_groups(investigator_identity_resolution(spark, source)),
        )
    )
    assert len(true_pairs & predicted_pairs) >= 0.99 * max(
        len(true_pairs), len(predicted_pairs)
    )


def test_each_distinct_contact_is_returned_once_on_messy_tables(spark, messy_tables):
    columns = ["event_source", "person_id", "first_name", "last_name"]
    contacts = connect_duckdb(messy_tables).sql(
        "FROM persons WHERE person_role = 'CONTACT'"
    )
    expected = contacts.select(", ".join(columns)).distinct()
    assert_same_rows(
        collect_sorted(investigator_identity_resolution(spark, messy_tables), *columns),
        expected.fetchall(),
    )


def test_surname_variants_are_not_shuffled(spark, tmp_path):
    registrations = [
        {
            "person_id": i,
            "first_name": "Ilva",
            "last_name": f"Torsmed-Birchwood {i}",
            "int_site_id": site,
        }
        for i, site in enumerate(map(str, range(500)))
    ]
    source = write_sources(tmp_path, contact_registrations=registrations)
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: registration_identities(spark, source).collect()
    )
    assert len(registrations) <= shuffled_row_count < 18 * len(registrations)


def test_registration_classification_shuffles_each_record_once(spark, tmp_path):
    persons = [contact(i, "MA", "Ilva", "Torsmed") for i in range(100)]
    registrations = [
        {"person_id": i, "first_name": "Ilva", "last_name": "Torsmed"}
        for i in range(300)
    ]
    source = write_sources(
        tmp_path, persons=persons, contact_registrations=registrations
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        identities_df = registration_identities(spark, source)
        assert count_shuffled_rows(spark, identities_df.collect) == 400
    assert collect_sorted(identities_df.groupBy("status").count()) == [
        ("known", 100),
        ("newcomer", 200),
    ]


def test_skew_handling_for_hot_sites_and_ids_preserves_identities(spark, tmp_path):
    rows = [(i, "Ilva" if i % 2 else "I.", "Torsmed", "heavy") for i in range(30)]
    rows += [(29, "Ilva", f"Alder {i}", f"S{i}") for i in range(30)]
    rows += [
        (100, "I.", "Aldder 7", "S7"),
        (101, "Oren", "Torsmed", "heavy"),
        (102, "Pia", "Kest", "S1"),
    ]
    columns = ("person_id", "first_name", "last_name", "int_site_id")
    source = write_sources(
        tmp_path, contact_registrations=[dict(zip(columns, row)) for row in rows]
    )
    with settings(spark, {MIN_HOT_KEY_ROWS_SETTING: "20"}):
        identities_df = registration_identities(spark, source)
    assert collect_sorted(identities_df.groupBy("main_person_id").count()) == [
        (0, 61),
        (101, 1),
        (102, 1),
    ]
    assert collect_sorted(identities_df) == collect_sorted(
        registration_identities(spark, source)
    )
