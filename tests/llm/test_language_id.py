"""Tests for language identification. All languages, hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from orderlens.llm import language_id, queries
from orderlens.llm.language_id import LanguageSettings, identify_languages
from orderlens.llm.tables import read_documents
from orderlens.llm.text_likelihood import fit_trigram_model, with_text_likelihoods
from orderlens.session import create_local_table
from tests.llm.support import make_corpus, run_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

_SYLLABLES = {"de": ["sch", "ung", "keit", "über"], "fr": ["eau", "oir", "été", "que"]}
_EVIDENCE_SCHEMA = "doc_id long, text string, host string, declared string"


def _generate_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, f"{_generate_text(language, seed)} taxi", language)
        for language in _SYLLABLES
        for seed in range(20)
    ]
    return fit_trigram_model(
        make_corpus(spark, [*rows, (None, None, "de"), (50, "unlabelled", None)])
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    context_rows = [
        (None, _generate_text(lang, n), f"www.{lang}-site.co.uk", None)
        for lang in _SYLLABLES
        for n in range(40)
    ]
    cases = [
        *(("taxi", "a.test", language, language) for language in _SYLLABLES),
        *(("taxi", f"b.{language}", "xx", language) for language in _SYLLABLES),
        *(
            ("taxi", f"{subdomain}.{lang}-site.co.uk", None, lang)
            for lang in _SYLLABLES
            for subdomain in ("www", "new")
        ),
        (_generate_text("fr", 99), "www.de-site.co.uk", "de", "fr"),
    ]
    evidence = create_local_table(
        spark,
        _EVIDENCE_SCHEMA,
        [*context_rows, *((n, *case[:3]) for n, case in enumerate(cases))],
    )
    predictions = dict(
        collect_rows(identify_languages(evidence, model), "doc_id", "language")
    )
    assert [predictions[n] for n in range(len(cases))] == [case[3] for case in cases]


def test_posteriors_follow_bayes_rule(spark, model, without_broadcast):
    rng = random.Random(9)
    hosts = ["a.x.de", "b.x.de", "y.test", None]
    texts = ["taxi", "taxi taxi", "ue", "ung", "eau"]
    rows = [
        (n, rng.choice(texts), rng.choice(hosts), rng.choice(["de", "fr", None]))
        for n in range(40)
    ]
    evidence = create_local_table(spark, _EVIDENCE_SCHEMA, rows)
    scores = dict(
        collect_rows(
            with_text_likelihoods(evidence, model), "doc_id", "log_likelihoods"
        )
    )

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    def sum_probs_for_hosts(*selected_hosts: str) -> np.ndarray:
        return text_probs[[row[2] in selected_hosts for row in rows]].sum(axis=0)

    text_probs = np.array(
        [normalize(np.exp(np.array(scores[n]) / 3)) for n in range(len(rows))]
    )
    confidences = dict(
        collect_rows(identify_languages(evidence, model), "doc_id", "confidence")
    )
    for n, _, host, declared in rows:
        prior = normalize(text_probs.sum(axis=0) + 1)
        if host:
            sibling_hosts = set(hosts[:2]) - {host} if host.endswith(".de") else ()
            prior = normalize(
                sum_probs_for_hosts(host)
                - text_probs[n]
                + 10 * normalize(sum_probs_for_hosts(*sibling_hosts) + 10 * prior)
            )
        odds = [
            (20 if declared == lang else 1) * (5 if str(host).endswith(lang) else 1)
            for lang in model.languages
        ]
        assert confidences[n] == pytest.approx(
            normalize(text_probs[n] * prior * odds).max()
        )


def test_extracts_text_host_and_declared_language_from_pages(spark):
    html = '<html class=x LANG="fr-CA"><script>var s="<p>"</script><nav>menu</nav><p>un&nbsp;mot<!-- c --></p>'
    meta = "<meta http-equiv='Content-Language' content='de'>"
    rows = [(1, "http://me@A.test:80/x", html), (2, "nowhere", meta), (3, None, None)]
    pages = with_clashing_columns(
        create_local_table(spark, "page_id long, url string, html string", rows)
    )
    actual = [
        ((text or "").split(), *rest)
        for text, *rest in collect_rows(language_id.extract_page_signals(pages))
    ]
    assert actual == [(["un", "mot"], "a.test", "fr"), ([], "", "de"), ([], "", None)]


def test_filter_relabels_valid_rows_and_drops_invalid_rows(spark, model):
    valid_rows = [
        (1, _generate_text("de", 1), "fr", None),
        (2, _generate_text("fr", 2, 100_000), None, "s"),
        (None, _generate_text("fr", 3), "fr", "s"),
    ]
    invalid_rows = [
        (3, None),
        (4, ""),
        (5, "123 !!"),
        (6, "это другой язык"),
        (None, "zzz wxyj"),
    ]
    documents = make_corpus(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    filtered = language_id.filter_by_language(documents, model)
    assert filtered.dtypes == documents.dtypes
    assert_same_rows(
        collect_rows(filtered, "doc_id", "lang"),
        [(1, "de"), (1, "de"), (2, "fr"), (None, "fr")],
    )
    assert (
        language_id.filter_by_language(
            documents, model, LanguageSettings(languages=["de"])
        ).count()
        == 2
    )


def test_scores_training_text_as_unseen(spark):
    clean_rows = [
        (seed, _generate_text(language, seed), language)
        for language in _SYLLABLES
        for seed in range(20)
    ]
    # Add two copies of synthetic gibberish with a valid language label.
    documents = make_corpus(
        spark, [*clean_rows, (50, "zzz wxyj plmk", "de"), (51, "zzz wxyj plmk", "de")]
    )
    noisy_model = fit_trigram_model(documents)
    clean_model = fit_trigram_model(make_corpus(spark, clean_rows))
    gibberish = documents.filter("doc_id = 50").select("text")
    seen, unseen = (
        with_text_likelihoods(gibberish, model).first()
        for model in (noisy_model, clean_model)
    )
    assert (
        seen.familiarity == unseen.familiarity
        and seen.log_likelihoods == pytest.approx(unseen.log_likelihoods)
    )
    assert_same_rows(
        collect_rows(
            language_id.filter_by_language(documents, noisy_model),
            "doc_id",
            "text",
            "lang",
        ),
        clean_rows,
    )


@pytest.mark.parametrize("size", [50, 3000])
def test_familiarity_of_random_codes_stays_low_as_training_set_grows(spark, size):
    rng = random.Random(3)
    # Append one random code to each training text; the last 100 codes form a separate test document.
    codes = ["".join(rng.choices("abcdef", k=4)) for _ in range(size + 100)]
    rows = [
        (seed, f"{_generate_text('de', seed, 100)} {codes[seed]}", "de")
        for seed in range(size)
    ]
    texts = create_local_table(
        spark,
        "doc_id long, text string",
        [(1, " ".join(codes[size:])), (2, _generate_text("de", size))],
    )
    scored = with_text_likelihoods(texts, fit_trigram_model(make_corpus(spark, rows)))
    familiarity = dict(collect_rows(scored, "doc_id", "familiarity"))
    assert familiarity[1] < 0.5 and familiarity[2] == 1


def test_keeps_labelled_rows_for_language_with_insufficient_training_data(spark):
    documents = make_corpus(
        spark,
        [
            (1, "The river was cold."),
            (2, "Bring your own lunch."),
            (3, "Few ships sail by."),
        ],
    )
    assert (
        language_id.filter_by_language(documents, fit_trigram_model(documents)).count()
        == 3
    )


def test_distinguishes_100_languages(spark):
    rows = [(index, chr(0x4E00 + index) * 20, f"l{index:02}") for index in range(100)]
    documents = make_corpus(spark, rows)
    filtered = language_id.filter_by_language(
        documents.withColumn("lang", lit("unknown")), fit_trigram_model(documents)
    )
    assert_same_rows(collect_rows(filtered, "doc_id", "text", "lang"), rows)


def test_handles_empty_and_unlabelled_input(spark, model):
    assert (
        identify_languages(create_local_table(spark, _EVIDENCE_SCHEMA), model).count()
        == 0
    )
    unlabelled = make_corpus(spark, [(1, "text", None)])
    empty_model = fit_trigram_model(unlabelled)
    evidence = language_id.extract_document_signals(unlabelled, "doc_id")
    assert collect_rows(
        identify_languages(evidence, empty_model), "language", "accepted"
    ) == [(None, False)]
    assert language_id.filter_by_language(unlabelled, empty_model).count() == 1


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    documents = read_documents(spark, sample_tables)
    is_held_out = pmod(xxhash64("text"), 2) == 0
    model = fit_trigram_model(documents.filter(~is_held_out), rows_per_language=30)
    evidence = language_id.extract_document_signals(
        documents.filter(is_held_out), "lang"
    )
    predictions = collect_rows(
        identify_languages(evidence, model, ["lang"]), "lang", "language", "accepted"
    )
    assert (
        np.mean(
            [
                label == predicted and accepted
                for label, predicted, accepted in predictions
            ]
        )
        > 0.99
    )


def test_report_covers_every_document_and_page(spark, sample_tables):
    expected = run_sql(
        "SELECT doc_id, NULL FROM documents UNION ALL SELECT NULL, page_id FROM pages",
        sample_tables,
    )
    assert_same_rows(
        collect_rows(queries.languages(spark, sample_tables), "doc_id", "page_id"),
        expected,
    )
