"""Tests for the license classifier, using synthetic paragraphs not seen in training."""

from __future__ import annotations

import pytest

from oddsmill.llm.license_notices import LICENSE_FAMILIES
from oddsmill.llm.licenses import train_license_model
from tests.compare import get_executed_plan
from tests.llm.texts import (
    sort_by_doc_id,
    documents,
    random_text,
    table,
    with_colliding_columns,
)

MIT = "Released under the MIT License."


def ordinary(seed: int) -> str:
    return f"The {random_text(seed, 4)} of a {random_text(-seed, 3)} is in this and by {random_text(seed + 0.5, 5)}."


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [*map(ordinary, range(3000)), None, MIT])
    )


def test_classifies_unseen_wordings_of_every_family(spark, model):
    cases = [
        (family, f"{ordinary(-1)} {template.format(name)}")
        for family, family_spec in LICENSE_FAMILIES.items()
        for name in family_spec.names
        for template in ("Our photos come under {} as well.", "YOU GET IT UNDER {}!")
    ]
    rows = sort_by_doc_id(model.scan(documents(spark, [text for _, text in cases])))
    is_correct = [
        row.license == family for row, (family, _) in zip(rows, cases, strict=True)
    ]
    assert sum(is_correct) >= 0.9 * len(cases)
    assert all(
        ok or row.license == "unknown" for ok, row in zip(is_correct, rows, strict=True)
    )


def test_incidental_mentions_and_unrecognized_licenses_are_unknown(spark, model):
    texts = [
        "Wir fahren mit dem Zug.",
        "The Apache people have land rights.",
        "My fishing license is under the seat.",
        "Licensed under the Frobnitz Community License.",
        "Is MIT License a good name for a band?",
        *map(ordinary, range(5000, 5050)),
    ]
    rows = sort_by_doc_id(model.scan(documents(spark, texts)))
    assert {row.license for row in rows} == {"unknown"}
    assert [(notice.family, notice.confirmed) for notice in rows[4].notices] == [
        ("MIT", False)
    ]
    assert min(row.probability for row in rows[5:]) > 0.9


def test_classifies_paragraphs_separately_and_joins_wrapped_lines(spark, model):
    text = (
        f"{ordinary(1)}\nLicensed under the GNU Lesser\nGeneral Public License\n\n{MIT}"
    )
    scanned_df = model.scan(documents(spark, [text]))
    row = scanned_df.first()
    assert [(notice.paragraph, notice.family) for notice in row.notices] == [
        (1, "LGPL"),
        (2, "MIT"),
    ]
    assert (row.n_paragraphs, row.families) == (3, ["LGPL", "MIT"])
    assert not any(
        operator in get_executed_plan(scanned_df)
        for operator in ("Python", "Exchange", "UDF")
    )


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, MIT),
        (3, MIT),
        (None, f"{random_text(1, 200_000)} {MIT}"),
    ]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    rows = sort_by_doc_id(model.scan(docs))
    assert [row.license for row in rows] == ["unknown", "unknown", "MIT", "MIT", "MIT"]
    assert rows[0].rest == "rest"


def test_empty_input(spark):
    model = train_license_model(documents(spark, []), sample_size=600)
    assert model.scan(documents(spark, [])).collect() == []
    assert model.scan(documents(spark, [MIT])).first().license == "MIT"
