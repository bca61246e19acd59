import random
import re
from itertools import accumulate, chain, count, islice

from orderlens.llm import queries
from orderlens.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import collect_rows


def _split_sentences(text: str) -> list[str]:
    sentences = [""]
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?$""", word):
            sentences.append("")
    return list(filter(None, sentences))


def _runs(word_counts: list[int]) -> set[tuple[int, int]]:
    runs = set()
    for first in range(len(word_counts)):
        ends = range(first + 1, len(word_counts) + 1)
        runs.update(
            (first, end) for end in ends[:2] if sum(word_counts[first:end]) >= 30
        )
        if len(ends) >= 3:
            for extended_runs in ((first, end) for end in ends[2:]), (
                (start, first + 3) for start in range(first, -1, -1)
            ):
                runs.update(
                    islice(
                        (
                            run
                            for run in extended_runs
                            if sum(word_counts[slice(*run)]) >= 8
                        ),
                        1,
                    )
                )
    return runs


def _brute_force(rows: list[tuple]) -> dict[int, str]:
    first_occurrences, results = {}, {}
    for doc_id, text in sorted(dict(rows).items()):
        sentences, removed_indices = _split_sentences(text or ""), set()
        sentence_words = [sentence.encode().split() for sentence in sentences]
        words, word_counts = tuple(chain(*sentence_words)), list(
            map(len, sentence_words)
        )
        offsets = [0, *accumulate(word_counts)]
        spans = [
            (offsets[first], offsets[end], first, end)
            for first, end in _runs(word_counts)
        ]
        for index, size in enumerate(word_counts):
            starts = (
                offsets[index] - left_context
                for left_context in (0, (30 - size) // 2, 30 - size)
                if size < 30
            )
            spans += [
                (start, start + 30, index, index + 1)
                for start in starts
                if 0 <= start <= len(words) - 30
            ]
        for start, stop, first, end in sorted(spans):
            if first_occurrences.setdefault(words[start:stop], (doc_id, start)) != (
                doc_id,
                start,
            ):
                removed_indices.update(range(first, end))
        retained_sentences = (
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        results[doc_id] = re.match(r"\s*", text or "", re.ASCII)[0] + "".join(
            retained_sentences
        )
    return results


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage = 'One two three. Four "five six!" Seven eight nine?'
    long_sentence = random_text(1, 60)
    rows = [
        (5, f"Intro here. {passage}\nOutro."),
        (2, passage.replace(" ", "  ")),
        (7, "One two three. Four five. Yes. No. Yes. No. Yes. No."),
        (8, long_sentence),
        (9, f"Heading\n{long_sentence}\nÉnd"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_sentences(make_corpus(spark, rows)).collect()
    }
    assert {doc_id: row.text for doc_id, row in result.items()} == dict(rows) | {
        5: "Intro here. Outro.",
        9: "Heading\nÉnd",
    }
    assert (result[5].n_removed, list(map(tuple, result[5].removed))) == (
        len(passage) + 1,
        [(12, 13 + len(passage))],
    )


def test_removes_entire_duplicate_passage_of_short_sentences(spark):
    lines = random_text(1, 150).replace(" ", "\n") + "\n"
    short_tail = f"{random_text(2, 10)}. Yes. No. Stop! Go! "
    rows = [
        (1, lines),
        (2, lines),
        (3, f"Menu\n{lines}End"),
        (4, short_tail),
        (5, f"{short_tail}Bye."),
    ]
    rows += [(6, "Too. Few. Words. Here."), (7, "Too. Few. Words. Here.")]
    actual = dict(
        collect_rows(
            remove_repeated_sentences(make_corpus(spark, rows, 1)), "doc_id", "text"
        )
    )
    assert actual == dict(rows) | {2: "", 3: "Menu\nEnd", 5: "Bye."}


def test_removes_only_complete_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark,
):
    cases = [
        (word_counts, head_length)
        for word_counts in ([1], [12], [29], [9, 14])
        for head_length in range(1, 45 - sum(word_counts))
    ]
    seeds, rows, expected = count(), [], {}
    for word_counts, head_length in cases:
        complete_sentences = "".join(
            f"{random_text(next(seeds), size)}. " for size in word_counts
        )
        head = f"{random_text(next(seeds), head_length)}. "
        tail = random_text(next(seeds), 45 - sum(word_counts) - head_length)
        for retained_text in (complete_sentences, ""):
            prefix = random_text(next(seeds), 5)
            suffix = random_text(next(seeds), 5)
            expected[len(rows)] = f"{prefix} {head}{retained_text}{tail} {suffix}."
            rows.append(
                (len(rows), f"{prefix} {head}{complete_sentences}{tail} {suffix}.")
            )
        rows.append(
            (
                len(rows),
                f"{random_text(next(seeds), 30)}. {complete_sentences}{random_text(next(seeds), 30)}.",
            )
        )
    assert (
        dict(
            collect_rows(
                remove_repeated_sentences(make_corpus(spark, rows)), "doc_id", "text"
            )
        )
        == dict(rows) | expected
    )


def test_deduplication_matches_brute_force(spark, without_broadcast):
    rng = random.Random(4)
    endings = [". ", "\n", "?) ", "!\r\n"]
    sentence_pool = [
        random_text(seed, rng.choice([1, 2, 5, 17])) + rng.choice(endings)
        for seed in range(9)
    ]
    texts = [
        " " * (index % 2) + "".join(rng.choices(sentence_pool, k=index % 11))
        for index in range(300)
    ]
    long_text = "".join(random_text(seed, 12) + ". " for seed in range(20_000))
    texts += [
        None,
        "",
        "\n\n",
        '"',
        "Again and again é. " * 50,
        long_text,
        "New. " + long_text,
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    actual = collect_rows(
        remove_repeated_sentences(
            make_corpus(spark, [*rows, rows[10], (None, long_text)])
        ),
        "doc_id",
        "text",
    )
    assert len(actual) == len(rows) + 2 and set(actual) == {
        *_brute_force(rows).items(),
        (None, long_text),
    }


def test_handles_empty_corpus_and_null_text(spark):
    assert remove_repeated_sentences(make_corpus(spark, [])).count() == 0
    assert collect_rows(remove_repeated_sentences(make_corpus(spark, [(1, None)]))) == [
        (1, "", 0, 0, [])
    ]


def test_report_matches_brute_force_on_sample_tables(spark, sample_tables):
    expected = _brute_force(
        run_sql("SELECT doc_id, text FROM documents", sample_tables)
    )
    assert (
        dict(
            collect_rows(
                queries.repeated_sentences(spark, sample_tables), "doc_id", "text"
            )
        )
        == expected
    )
