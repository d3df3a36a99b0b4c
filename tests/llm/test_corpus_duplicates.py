"""SimHash components and line dedup against brute force over built rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from zoneflow.llm import line_dedup, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k:k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    """Smallest node that each of ``nodes`` reaches, by repeated passes."""
    least = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def varied_texts(count, seed):
    """Texts of which many differ from an earlier one in a word or not at all."""
    rng, texts = random.Random(seed), []
    words = [f"w{k}" for k in range(300)]
    for _ in range(count):
        if texts and rng.random() < 0.6:
            text = rng.choice(texts).split(" ")
            if rng.random() < 0.7:
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = rng.choices(words, k=rng.choice([2, 40, 200]))
        texts.append(" ".join(text))
    return texts


def test_components_equal_brute_force(documents):
    texts = [*varied_texts(250, 1), None, "", "A b", "a B", "À b"]
    values = {k: plain_fingerprint(t) for k, t in enumerate(texts, 1)}
    least = smallest_reachable(values, lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    found = simhash.near_duplicates(documents(texts), "doc_id").collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in found} == values
    assert {r.doc_id: r.component for r in found} == least


def test_links_between_fingerprints_survive_small_blocks(spark):
    """Half of the values share a band, so their group is cut into parts."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(150)} | {rng.getrandbits(12) for _ in range(150)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:100]}
    signed = {v - 2 ** 64 if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), block_rows=16)
    pairs = {(r.a, r.b) for r in links.collect()}
    near = lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 3
    wanted = smallest_reachable(signed, near)
    assert smallest_reachable(signed, lambda a, b: (a, b) in pairs or (b, a) in pairs) == wanted


def test_one_document_of_each_component_stays(odd_documents):
    kept = simhash.without_near_duplicates(odd_documents, "doc_id")
    assert kept.columns == odd_documents.columns
    # Texts without words have one fingerprint; rows without a key stay.
    counts = Counter(r.doc_id for r in kept.collect())
    assert counts[None] == 2 and counts[1] == 1 and counts[7] == 1
    assert not {2, 3, 4, 8} & set(counts)
    assert max(n for k, n in counts.items() if k is not None) == 1
    assert simhash.without_near_duplicates(odd_documents.limit(0), "doc_id").count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = row
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "a", "ab"]) + text[k + rng.randrange(2):] or "a"
    return text


@pytest.mark.parametrize("most", [1, 2, 3])
def test_banded_distance_equals_the_full_table(most):
    rng = random.Random(most)
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
        b = edited(rng, a, rng.randrange(5))
        assert line_dedup.edit_distance(a, b, most) == min(plain_distance(a, b), most + 1), (a, b)


def test_repeated_lines_equal_brute_force(documents):
    rng, lines = random.Random(5), []
    for _ in range(160):
        fresh = "".join(rng.choices("abcdefgh ", k=rng.randrange(15, 40)))
        lines.append(edited(rng, rng.choice(lines), rng.randrange(4)) if lines and rng.random() < 0.6 else fresh)
    texts = ["\n".join(lines[k:k + 4]) for k in range(0, len(lines), 4)]
    places = {(d, n): line for d, text in enumerate(texts, 1) for n, line in enumerate(text.split("\n"))}
    least = smallest_reachable(places, lambda a, b: places[a] == places[b] or min(len(places[a]), len(places[b])) >= 20
                               and abs(len(places[a]) - len(places[b])) <= 2 and plain_distance(places[a], places[b]) <= 2)
    wanted = {d: "\n".join(line for n, line in enumerate(text.split("\n")) if least.get((d, n), (d, n)) == (d, n))
              for d, text in enumerate(texts, 1)}
    found = line_dedup.without_repeated_lines(documents(texts), "doc_id").collect()
    assert {r.doc_id: r.text for r in found} == wanted
    assert any(r.repeats for r in found)


def test_a_line_in_every_document_stays_once(documents):
    shared = "this very line stands in every one of them"
    found = line_dedup.without_repeated_lines(documents([f"{shared}\nnumber {k}" for k in range(300)]), "doc_id").collect()
    assert sum(shared in r.text for r in found) == 1
    assert sorted(r.text.split("\n")[-1] for r in found) == sorted(f"number {k}" for k in range(300))


def test_long_lines_may_differ_in_a_share_of_their_words(documents):
    rng, lines = random.Random(6), []
    vocabulary = [rng.choice(["word", "\u00e9t\u00e9", "longer"]) + str(k) for k in range(400)]
    for _ in range(150):
        line = list(rng.choice(lines)) if lines and rng.random() < 0.7 else rng.choices(vocabulary, k=rng.randrange(17, 70))
        for _ in range(rng.randrange(5) if len(lines) % 2 else 1):
            k = rng.randrange(len(line))
            line[k:k + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
        lines.append(line)
    texts = dict(enumerate(map(" ".join, lines), 1))
    least = smallest_reachable(texts, lambda a, b: line_dedup.edit_distance(texts[a], texts[b], 2) <= 2 or plain_distance(
        lines[a - 1], lines[b - 1]) <= max(len(lines[a - 1]), len(lines[b - 1])) // 20)
    found = line_dedup.without_repeated_lines(documents(list(texts.values())), "doc_id").collect()
    assert {r.doc_id for r in found if not r.repeats} == {k for k in texts if least[k] == k}
    assert 20 < sum(r.repeats for r in found) < 130


def test_a_few_changed_characters_are_found_in_lines_of_any_length(documents):
    """Edits that join, split, add and remove words, around the lengths at which keys change."""
    rng, texts = random.Random(7), []
    for size in [*range(16, 66), 90]:
        line = " ".join(rng.choice(["ab", "\u6f22", "word"]) + str(rng.randrange(10 ** 6)) for _ in range(size))
        other = line
        for _ in range(2):
            k = rng.choice([m.start() for m in re.finditer("[ \u6f22]", other)])
            other = other[:k] + rng.choice(["", "x", "\u5b57", " "]) + other[k + 1:]
        texts += [line, other]
    found = {r.doc_id: r.repeats for r in line_dedup.without_repeated_lines(documents(texts), "doc_id").collect()}
    assert found == {k: int(k % 2 == 0) for k in found} and len(found) == len(texts)


def test_keys_are_exchanged_in_little_room(documents):
    """Per line of 80 words some 12 keys of 12 bytes, and rows only for keys of different lines."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(80)) for _ in range(200)]
    near = texts[0].replace(" ", " x", 1)
    packed = line_dedup.line_keys(documents([*texts, texts[1], near]), 2, 20)
    assert sum(len(r["keys"]) + len(r["lines"]) for r in packed.collect()) < 202 * 200
    lines = {r.line % 2 ** 64 for r in line_dedup.keys_of_several_lines(packed).collect()}
    assert lines == {line_dedup.line_hash(texts[0]), line_dedup.line_hash(near)}


def test_words_are_hashed_as_they_are_split():
    lines = ["\u6f22\u5b57 and\u3042 na\u00efve", " \u3000 ", "and  na\u00efve\u3000\u5b57\u00a0", "x", "and"]
    split = [["\u6f22", "\u5b57", "and", "\u3042", "na\u00efve"], [], ["and", "na\u00efve", "\u5b57"], ["x"], ["and"]]
    assert [line_dedup.words(line) for line in lines] == split
    characters = np.array([ord(c) for line in lines for c in line], dtype=np.uint32)
    hashes, counts = line_dedup.word_hashes(characters, np.array([len(line) for line in lines]))
    assert counts.tolist() == [len(line) for line in split]
    pairs = set(zip([word for line in split for word in line], hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs}) == 6


def test_shared_keys_are_summed_up_before_the_shuffle(spark):
    rows = [(1, 7, True), (1, 8, False), (2, 7, True), (2, 7, True), (3, 7, False), (3, 8, False)]
    found = line_dedup.shared_keys(spark.createDataFrame(rows, "key bigint, line bigint, own boolean"))
    assert [r.key for r in found.collect()] == [1]
    assert "partial_min" in found._jdf.queryExecution().executedPlan().toString()


def test_many_repeats_in_few_documents_are_not_broadcast(documents, monkeypatch):
    rows = documents(["again\n" * 50])
    for most, sent in ((50, True), (49, False)):
        monkeypatch.setattr(line_dedup, "BROADCAST_NUMBERS", most)
        found = line_dedup.without_repeated_lines(rows, "doc_id")
        assert ("strategy=broadcast" in found._jdf.queryExecution().analyzed().toString()) == sent
        assert found.first().repeats == 49


def test_short_lines_repeat_if_equal_and_blank_lines_stay(documents):
    texts = ["Yes.\n\nFirst.", "Yes.\n\n \u3000\nYet.", "\n \u3000\nYes."]
    found = line_dedup.without_repeated_lines(documents(texts), "doc_id").collect()
    assert {r.doc_id: r.text for r in found} == {1: texts[0], 2: "\n \u3000\nYet.", 3: "\n \u3000"}


def test_line_dedup_keeps_odd_rows(odd_documents):
    found = line_dedup.without_repeated_lines(odd_documents, "doc_id")
    assert found.columns == [c for c in odd_documents.columns if c != "repeats"] + ["repeats"]
    assert found.count() == odd_documents.count()
    assert line_dedup.without_repeated_lines(odd_documents.limit(0), "doc_id").count() == 0
