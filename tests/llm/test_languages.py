"""Language mixtures on held-out texts, texts of two languages and odd rows."""

import numpy as np
import pytest

from cardlens.llm import languages
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{sf_dir()}/documents.parquet").select("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def model(docs):
    return languages.fit_languages(docs.where(~languages.held_out()))


def test_held_out_languages_are_found(docs, spark):
    known = {r.doc_id: r.lang for r in docs.collect()}
    rows = languages.document_languages(spark, sf_dir()).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(known) and len(held) > 300
    assert np.mean([r.lang_pred == known[r.doc_id] for r in held]) > 0.99
    assert all(0 <= r.score <= 1 and sum(x.share for x in r.languages) == pytest.approx(1, abs=1e-3) for r in rows)


def test_shares_of_a_text_of_two_languages(docs, model, spark):
    longest = {r.lang: r.text for r in docs.where("length(text) > 3000").orderBy("text").collect()}
    parts = {"en": longest["en"][:2000], "de": longest["de"][:1000]}
    letters = {k: sum(len(c.encode()) for c in v if c.isalpha()) for k, v in parts.items()}
    mixed = "\n".join(parts.values())
    rows = [
        (1, mixed, "x"), (2, None, "x"), (3, "12 !? \n", "x"), (4, "", "x"), (5, longest["es"] * 300, "x"), (6, longest["es"].upper(), "x"), (1, mixed, "x"),
    ]
    got = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, languages string"), model).collect()
    found = {r.doc_id: {x.language: x.share for x in r.languages} for r in got}
    assert len(got) == len(rows)
    assert found[1] == pytest.approx({k: n / sum(letters.values()) for k, n in letters.items()}, abs=0.06)
    assert found[2] == found[3] == found[4] == {}
    assert max(found[5], key=found[5].get) == max(found[6], key=found[6].get) == "es"


def test_mixture_is_the_likeliest_one():
    # Two made-up languages over the n-grams of one text: shares must match a search over all of them.
    text = b" abcd abce abcf "
    found, _ = languages.gram_counts(text)
    chances = np.full((1 << languages.BUCKET_BITS, 2), 1e-6, np.float32)
    chances[found[:8], 0] = 0.1
    chances[found[8:], 1] = 0.2
    names, shares = languages.LanguageModel(["a", "b"], chances).mixture(text)
    grid = np.linspace(0, 1, 10_001)[1:-1]
    best = grid[np.log(chances[found] @ np.array([grid, 1 - grid])).sum(axis=0).argmax()]
    assert dict(zip(names, shares))[0] == pytest.approx(best, abs=0.01)


def test_nothing_to_learn_from(docs, spark):
    none = languages.fit_languages(docs.where("lang IS NULL"))
    assert none.languages == []
    assert languages.identify_languages(docs.limit(2), none).where("size(languages) = 0").count() == 2
