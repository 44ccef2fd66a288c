"""Corpus operators against plain versions, on small rows made up here."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketry.llm.benchmark_leaks import benchmark_leaks, without_leaks
from bracketry.llm.context_tree import (CONTEXT_SHARES, DEPTH, OWN_WEIGHTS, hash_fold,
                                        score_texts)
from bracketry.llm.language_mix import in_one_language, language_mix
from bracketry.llm.near_duplicates import keep_one_of_each, near_duplicates
from bracketry.llm.packing import SEQUENCE, pack, plan
from bracketry.llm.quality_model import quality
from bracketry.llm.repeated_passages import remove_repeats, repeated_passages
from bracketry.llm.token_fertility import token_fertility
from bracketry.llm.url_filter import filter_urls
from bracketry.llm.web_archive import read_index, read_records, write_archive

SCHEMA = ("doc_id long, text string, lang string, id string, component string, n string, "
          "held string, label string")


def prose(seed: int, n: int, letters: str = "abdeginorstu") -> list[str]:
    """Invented words with a skewed frequency, as in real text."""
    rng = random.Random(seed)
    stock = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(400)]
    return [stock[int(400 * rng.random() ** 2)] for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Ordinary texts, copies, near copies, and odd ones: null, empty, blank, one word, accents,
    control characters, one word without end, one very long text."""
    base = {k: " ".join(prose(k, 60 + 7 * k)) for k in range(24)}
    edited = base[3].split()
    edited[50] = "changed"
    shared = " ".join(prose(99, 60))
    base |= {30: base[3], 31: " ".join(edited), 32: base[3].upper().replace(" ", "\n"), 33: None,
             34: None, 35: "", 36: " \t\n", 37: "word", 38: "Word", 39: "Ünïcode über straße 東京",
             40: "x" * 5000, 41: " ".join(prose(41, 30000)), 42: "\x00 \x1c  a\r\nb b",
             43: f"{base[5]} {shared} {base[6]}", 44: f"{base[7]}\n{shared}\n{base[8]}",
             45: "a b c d", 46: "a b c", 47: "same line\nsame line\n\n same line\nend"}
    return base


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, "en", "x", "x", "x", "x", "x") for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        w = words(text)
        sets[k] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert group[31] == 3
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in group if group[k] == k}


def test_repeated_passages_are_found_and_cut(docs, texts):
    found = repeated_passages(docs).collect()
    assert {43, 44, 3, 30, 31, 32} <= {r.doc_id for r in found}
    assert not {9, 10, 33, 35, 36, 37, 40} & {r.doc_id for r in found}
    for r in found:
        passage = texts[r.doc_id].encode()[r.start_byte:r.end_byte]
        assert len(passage.split()) == r.end_word - r.start_word >= 25
    left = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert left[3] == texts[3] and left[9] == texts[9] and left[33] is None
    assert 30 not in left or len(left[30]) < len(texts[30]) / 2
    assert len(words(left[44])) < len(words(texts[44])) - 40


def test_benchmark_questions_with_other_values_are_found(spark):
    question = ("A farmer named Miller sells 12 baskets of ripe apples for 3 dollars each and then "
                "gives 12 baskets to his old neighbour Smith before the market closes")
    other = question.replace("12", "45").replace("Miller", "Jones").replace("3 dollars", "7 euros")
    clash = other.replace("gives 45", "gives 44")
    rows = [(1, f"Some words first. {question} and more."), (2, f"Intro text here. {other}."),
            (3, " ".join(prose(5, 200))), (4, None), (5, ""), (6, " ".join(prose(1, 9))),
            (7, f"Intro. {clash}"), (None, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {None, 3, 4, 5, 6, 7}
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_questions_are_found_inside_sentences(spark):
    # Questions made up for the test, of 15, 6, 5, 3 and 9 words.
    questions = ["Which of these old bridges across the wide river was built before the others were",
                 "Who painted the ceiling of churches", "What is 12 plus 30", "Define molar mass",
                 "Seconds pass slowly when nobody in the room speaks"]
    rows = [(k, f"We asked them today {q} and they went on") for k, q in enumerate(questions)]
    rows += [(5, "He said What is 13 plus 30 and left"), (6, "Who painted the ceiling of"),
             (7, "They waited for 12 Seconds pass slowly when nobody in the room speaks"),
             (8, questions[0]), (9, questions[1].lower())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(k, k) for k in range(5)} | {(7, 4), (8, 0), (9, 1)}


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = set()
    for k, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), SEQUENCE)):
            part = ids[at:at + SEQUENCE]
            expected.add((k, piece, at, len(part), zlib.crc32(part.tobytes())))
    rows = pack(docs).collect()
    assert {tuple(r[:5]) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= SEQUENCE


def test_plan_fills_sequences():
    # Mostly short documents and some full sequences, as in a corpus of ordinary texts.
    counts = (400 * np.exp(-np.arange(65) / 15)).astype(np.int64)
    counts[[0, 64]] = 0, 100
    rows = plan(counts)
    total = (counts * np.arange(65)).sum()
    ends = {}
    for length in range(1, 65):
        own = rows[rows[:, 0] == length]
        for (_, first, sequence, _), last in zip(own, [*own[1:, 1], counts[length]]):
            for k in range(last - first):
                ends[sequence + k] = ends.get(sequence + k, 0) + length
    assert sum(ends.values()) == total and max(ends.values()) <= 64
    assert len(ends) <= math.ceil(total / 64) * 1.01


def test_context_tree_matches_plain_recursion(docs, texts):
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    count = Counter(w for k, t in texts.items() if not held[k] for w in [*words(t), b"\n"])
    nodes, longer = {}, defaultdict(set)

    def decisions(tokens, at=0):
        # Of all tokens from number ``at`` on, each byte after the bytes before it in the text.
        full = [t if t == b"\n" else t + b" " for t in tokens]
        first, full = len(b"".join(full[:at])), b"".join(full)
        for i, byte in enumerate(full[first:], first):
            context = tuple(full[i - j] if i >= j else 0 for j in range(1, DEPTH + 1))
            for k in range(8):
                yield context, (byte | 256) >> 8 - k, byte >> 7 - k & 1

    steps = Counter(x for k, t in texts.items() if not held[k]
                    for x in decisions([*words(t), b"\n"]))
    for (context, node, bit), n in steps.items():
        for depth in range(DEPTH + 1):
            nodes.setdefault((context[:depth], node), [0, 0])[bit] += n
            if depth:
                longer[context[:depth - 1], node].add(context[:depth])

    def own(key):
        a, b = nodes[key]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    known = {}
    for key in sorted(nodes, key=lambda k: -len(k[0])):
        known[key] = own(key) if len(key[0]) == DEPTH else np.logaddexp(
            own(key), sum(known[c, key[1]] for c in longer[key])) - math.log(2)

    def one(context, node, depth=0):
        key = context[:depth], node
        if key not in nodes:
            return .5
        a, b = nodes[key]
        if depth == DEPTH:
            return (b + .5) / (a + b + 1)
        w = math.exp(own(key) - math.log(2) - known[key])
        return w * (b + .5) / (a + b + 1) + (1 - w) * one(context, node, depth + 1)

    total, seen = sum(count.values()), Counter(count.values())
    discount = seen[1] / (seen[1] + 2 * seen[2])

    def score(tokens, at):
        spelled = sum(math.log(p if bit else 1 - p)
                      for context, node, bit in decisions(tokens[:at + 1], at)
                      for p in [one(context, node)])
        known = max(count[tokens[at]] - discount, 0) / total
        return math.exp(spelled), known + math.exp(spelled) * discount * len(count) / total

    def in_order(tokens):
        # One token after the other, each by its own chance and by how often it came before.
        chances, ways = [score(tokens, i) for i in range(len(tokens))], []
        for share in CONTEXT_SHARES:
            for weight in OWN_WEIGHTS:
                before, way = Counter(), 0.0
                for i, (t, (spelled, known)) in enumerate(zip(tokens, chances)):
                    chance = share * spelled + (1 - share) * known
                    way += math.log((weight * chance + before[t]) / (weight + i))
                    before[t] += 1
                ways.append(way)
        return (np.logaddexp.reduce(ways) - math.log(len(ways))) / math.log(10)

    found = {r.doc_id: r for r in score_texts(docs, hash_fold("doc_id", 7) == 2).collect()}
    assert len(found) == len(texts)
    for k, text in texts.items():
        tokens, r = [*words(text), b"\n"], found[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[k], len(tokens), sum(t in count for t in tokens), total)
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        if len(tokens) < 120 and k != 40:
            assert r.score == pytest.approx(in_order(tokens), rel=1e-7)


def test_word_order_counts_in_the_score(spark):
    line = "the old boat left its harbour early and came back before noon".split()
    mixed = random.Random(1).sample(line, len(line))
    rows = [(k, " ".join(line * 3)) for k in range(20)]
    rows += [(90, " ".join(line)), (91, " ".join(mixed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 90).collect()}
    assert found[90].base_score == pytest.approx(found[91].base_score)
    assert found[90].score > found[91].score + 5


def test_languages_are_learned_and_mixed(spark):
    sounds = {"aa": "aeiklmn", "bb": "oursztp", "cc": "ÿéèùçôb"}
    rows = [(100 * j + k, " ".join(prose(100 * j + k, 40, s)), lang)
            for j, (lang, s) in enumerate(sounds.items()) for k in range(40)]
    both = " ".join(prose(7, 60, sounds["aa"]) + prose(8, 40, sounds["bb"]))
    odd = [(900, both, "aa"), (901, None, "aa"), (902, "12 34 !", "bb"), (903, "", None),
           (904, " ".join(prose(11, 50, sounds["bb"])), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    fold = hash_fold("doc_id", 5) == 0
    found = {r.doc_id: r for r in language_mix(docs, fold).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows if found[k].held_out)
    assert found[900].languages == ["aa", "bb"] and 0.5 < found[900].score < 0.7
    assert [found[k].lang_pred for k in (901, 902, 903, 904)] == ["und", "und", "und", "bb"]
    assert {r.doc_id for r in in_one_language(docs, F.lit(False)).collect()} == set(found) - {
        901, 902, 903}
    assert {r.lang_pred for r in language_mix(docs, F.lit(True)).collect()} == {"und"}


def test_quality_separates_held_out_labels(spark):
    def text(k):
        return " ".join(prose(k, 80)) if k % 3 else " ".join(w.upper() + "$" for w in prose(k, 80))

    docs = spark.createDataFrame([*((k, text(k)) for k in range(400)), (900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), "x") for k in range(400)],
                                   "doc_id long, quality int, text string")
    found = quality(docs, labels, hash_fold("doc_id", 4) == 2).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.97
    alone = quality(docs, labels.limit(0), F.lit(False)).select("score").distinct().collect()
    assert [r.score for r in alone] == [0.5]


def test_fertility_counts_match_plain_ones(docs, texts):
    found = {r.doc_id: r for r in token_fertility(docs).collect()}
    for k, text in texts.items():
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1
                    for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed)
    assert found[9].kept and not found[40].kept


# The same ordinary sentence in many scripts, written for the test.
SENTENCES = {
    "latin": "The small boat left the harbour early in the "
             "morning and came back with fresh fish before noon.",
    "greek": "Η μικρή βάρκα έφυγε από το λιμάνι νωρίς το "
             "πρωί και γύρισε με φρέσκα ψάρια πριν από το μεσημέρι.",
    "cyrillic": "Маленькая лодка вышла из гавани рано утром и вернулась "
                "со свежей рыбой ещё до полудня, когда город проснулся.",
    "armenian": "Փոքր նավակը վաղ առավոտյան դուրս եկավ նավահանգստից և "
                "կեսօրից առաջ վերադարձավ թարմ ձկով, երբ քաղաքը արթնացավ։",
    "hebrew": "הסירה הקטנה יצאה מן הנמל מוקדם בבוקר וחזרה "
              "עם דגים טריים לפני הצהריים כאשר העיר התעוררה.",
    "arabic": "غادر القارب الصغير الميناء في الصباح الباكر وعاد "
              "ومعه سمك طازج قبل الظهر عندما استيقظت المدينة.",
    "devanagari": "छोटी नाव सुबह जल्दी बंदरगाह से निकली और "
                  "दोपहर से पहले ताज़ी मछली लेकर वापस आ गई।",
    "bengali": "ছোট নৌকাটি খুব ভোরে বন্দর ছেড়ে গেল "
               "এবং দুপুরের আগে তাজা মাছ নিয়ে ফিরে এল।",
    "tamil": "சிறிய படகு அதிகாலையில் துறைமுகத்தை விட்டு புறப்பட்டு மதியத்திற்கு "
             "முன் புதிய மீன்களுடன் திரும்பி வந்தது, நகரம் அப்போது விழித்தது.",
    "thai": "เรือ ลำเล็ก ออกจาก ท่าเรือ แต่เช้า และ "
            "กลับมา พร้อม ปลาสด ก่อน เที่ยง วัน",
    "georgian": "პატარა ნავი დილით ადრე გავიდა ნავსადგურიდან და "
                "შუადღემდე დაბრუნდა ახალი თევზით, როცა ქალაქმა გაიღვიძა.",
    "ethiopic": "ትንሿ ጀልባ በማለዳ ከወደቡ ወጣች እና ከቀትር "
                "በፊት ትኩስ ዓሣ ይዛ ተመለሰች ከተማዋም ነቃች።",
    "hangul": "작은 배가 아침 일찍 항구를 떠나 "
              "정오가 되기 전에 싱싱한 생선을 싣고 돌아왔다.",
    "kana": "小さな 船は 朝早く 港を 出て、 昼前に "
            "新しい 魚を たくさん 積んで 町へ 帰って きました。",
    "han": "小船 清晨 离开 港口， 中午 之前 带着 "
           "新鲜的 鱼 回来， 城里的 人们 都 醒了。",
}


def test_ordinary_texts_of_every_script_are_kept(spark):
    # The second half are texts of one letter each, which no script's band should accept.
    one_letter = [" ".join(t[1] * k for k in range(1, 14)) for t in SENTENCES.values()]
    docs = spark.createDataFrame(list(enumerate([*SENTENCES.values(), *one_letter])),
                                 "doc_id long, text string")
    kept = {r.doc_id for r in token_fertility(docs).where("kept").collect()}
    assert [name for k, name in enumerate(SENTENCES) if k not in kept] == []
    assert [name for k, name in enumerate(SENTENCES, len(SENTENCES)) if k in kept] == []


def test_archive_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/\r\ny", None),
             (4, "u", ""), (5, "u", "one\r\n\r\ntwo"), (-6, "u", "<p>é</p>")]
    path = os.path.join(scratch_dir, "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    newest = {}
    for k, _, html in pages:
        newest[html or ""] = max(k, newest.get(html or "", k))
    records = {r.page_id: bytes(r.record) for r in read_records(spark, path).collect()}
    found = {r.page_id: r for r in read_index(spark, path).collect()}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for k, _, html in pages:
        data, r, first = (html or "").encode(), found[k], newest[html or ""]
        assert (r.payload_bytes, r.record_type, r.refers_to, r.intact) == (
            len(data), "response" if first == k else "revisit", None if first == k else first, True)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        header, payload = records[k].split(b"\r\n\r\n", 1)
        assert payload == data + b"\r\n\r\n" and header.startswith(b"WARC/1.1\r\n")


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://Www.Example.ORG/es/1": "example.org/es/", "https://example.org/en/12?x": None,
            "http://a.b.org/": "org/", "http://a.org": None, "http://x.com/fr/1": "com/fr/",
            "http://x.com/de/#t": "com/de/", "http://xcom/fr/1": None, "no url": None, None: None,
            "http://notexample.org/es/": "org/", "http://x.net?a=/fr/": None}
    urls["https://example.org/en/12?x"] = "example.org/en/1"
    rows = [(k, u) for k, u in enumerate(urls)] * 2
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    for r in found:
        url = rows[r.page_id][1]
        assert r.rule == urls[url] and r.verdict in ("allow", "block")
        if r.rule:
            assert r.verdict == ("allow" if r.rule in ("org/", "com/fr/") else "block")
    by_url = {rows[r.page_id][1]: (r.host, r.path) for r in found}
    assert by_url["http://Www.Example.ORG/es/1"] == ("www.example.org", "/es/1")
    assert by_url["http://x.net?a=/fr/"] == ("x.net", "") and by_url[None] == ("", "")


@pytest.mark.parametrize("operator", [
    near_duplicates, repeated_passages, remove_repeats, keep_one_of_each, pack, token_fertility,
    lambda d: score_texts(d, F.lit(False)), lambda d: language_mix(d, F.lit(False)),
    lambda d: quality(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(False)),
    lambda d: filter_urls(d, id_col="doc_id", url_col="text")])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_letters_with_marks_have_their_own_band(spark):
    """Ordinary sentences and made-up junk in the same letters."""
    good = ["Sáng nay trời mưa rất to nên tôi ở nhà đọc sách và uống trà. Mẹ tôi nấu cơm với cá và rau.",
            "Ní ọjọ́ kan, ọmọdékùnrin kan lọ sí ọjà láti ra ẹja àti ẹ̀fọ́ fún ìyá rẹ̀. Ó pàdé ọ̀rẹ́ rẹ̀."]
    junk = ["ẩ1ẫ#ặ$ ếề%ể ễệ&ỉ ịọ*ỏ ốồ(ổ ỗộ)ớ ờở_ỡ ợụ+ủ ứừ=ử ữự~ỳ ỵỷ^ỹ Ạạ|Ảả Ấấ<Ầầ Ẩẩ>Ẫẫ",
            "xK9 qZ7w vB2nM jH4 pL0x rT8y gF5d sW1q aE3z cV6b uN9m iO2k"]
    rows = spark.createDataFrame([*enumerate(good + junk)], "doc_id long, text string")
    assert {r.doc_id for r in token_fertility(rows).collect() if r.kept} == {0, 1}
