"""Tokenizers against their libraries, packing, page text and the language model."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.byte_bpe import PATTERN, PrefixEncoder, decode_ids, encode_texts, read_ranks
from tillstream.llm.html_text import extract_text, minimum_cut
from tillstream.llm.lm_score import score_documents, train_network
from tillstream.llm.packing import BLOCK_PIECES, fill_windows, pack_pieces, token_pieces
from tillstream.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = " \n\t\x1c\x85 ab1.'▁éİΣß́🎉中　s<|>"
ODD = [None, "", " ", "  a  b ", "a \n b\n\n", "<|endoftext|> </s> <s>", "it's THEY'LL", "x" * 2000, " " * 300, "日本語 テキスト", "½ ² ٣"]


def odd_rows():
    chosen = random.Random(5)
    return list(enumerate(ODD + ["".join(chosen.choice(LETTERS) for _ in range(chosen.randrange(40))) for _ in range(500)]))


def test_byte_bpe_equals_the_library_and_decodes(make_docs):
    ranks_file, rows = f"{FOLDER}/byte_bpe_50k.tiktoken", odd_rows()
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})
    found = {r.doc_id: r for r in decode_ids(encode_texts(make_docs(rows), ranks_file), ranks_file).collect()}
    for i, text in rows:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_appends_and_edits_renew_the_encoding():
    encoder, chosen = PrefixEncoder(read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")), random.Random(2)
    for _ in range(200):
        text = "".join(chosen.choice("the andering of") for _ in range(200)).encode()
        last, at = encoder.extend(text, []), chosen.randrange(180)
        assert encoder.tokens(last) == encoder.merge(text)
        assert encoder.extend(text, last[:at]) == last
        edited, renewed = encoder.replace(text, last, at, at + 5, b"ing th")
        assert edited == text[:at] + b"ing th" + text[at + 5 :] and renewed == encoder.extend(edited, [])


def test_token_counts_equal_the_library(make_docs):
    model, rows = f"{FOLDER}/piece_bpe_32k.model", odd_rows()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in count_tokens(make_docs(rows), model, limit=20).collect()}
    for i, text in rows:
        n = len(library.encode(text or ""))
        assert (found[i].n_tokens, found[i].over_limit, found[i].n_bytes) == (n, n > 20, len((text or "").encode()))


def test_packed_windows_hold_every_id_once(spark, make_docs, prose):
    tokenizer_file = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(tokenizer_file)
    rows = odd_rows() + [(1000 + i, prose(i, 40 * i)) for i in range(40)]
    pieces = token_pieces(make_docs(rows), tokenizer_file, window=256)
    windows, documents = defaultdict(list), defaultdict(list)
    for r in pack_pieces(spark, pieces, window=256, block_windows=16).collect():
        windows[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(part for _, part, _ in sorted(documents[i])) == ids
        assert {size for *_, size in documents[i]} == {len(ids) // 4}
    for members in windows.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_pieces(spark, token_pieces(make_docs([]), tokenizer_file)).count() == 0


def test_many_short_pieces_are_packed_in_bounded_memory(spark):
    pieces = spark.range(200_000).selectExpr("id AS doc_id", "0L AS start", "1 + id % 3 AS length")
    placed = pack_pieces(spark, pieces)
    windows = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count("*").alias("pieces"))
    assert windows.where("n > 4096 or n != end").count() == 0
    assert windows.agg(F.sum("pieces"), F.sum("n")).first()[:] == (200_000, 399_999)
    assert windows.count() <= 1.25 * 399_999 / 4096

    tracemalloc.start()
    fill_windows(np.arange(BLOCK_PIECES) % 127 + 1, 4096)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_differencing_leaves_little_padding():
    lengths = np.random.default_rng(1).integers(1, 2000, 3000)
    numbers, _ = fill_windows(lengths, 4096)
    loads = np.bincount(numbers, lengths)
    assert loads.max() <= 4096 and loads.sum() / (len(loads) * 4096) > 0.97


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site. Please read on and accept them all.</div>
      <article><header><h1>Head &amp; tail</h1></header><p>First&nbsp;one <b>bold</b>\n text.<p>Second<br>line.<aside>Related</aside>
      <form><input>Mail</form><p>Last.</p><div id="comments"><p>Great post!</p></div></article><div class="ad">Buy.</div><footer>c</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "plain text. "), (4, "u", "<p>a < b<p")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head & tail\n\nFirst one bold text.\n\nSecond line.\n\nLast.", 2: "", 3: "", None: "plain text.", 4: "a < b<p"}


def test_minimum_cut_is_the_cheapest_labelling():
    chosen = random.Random(4)
    for _ in range(200):
        scores = [chosen.uniform(-3, 3) for _ in range(7)]
        edges = [(i, i + 1, chosen.uniform(0, 2)) for i in range(6)] + [(0, 4, 1.0)]

        def cost(labels):
            return sum(abs(s) for s, keep in zip(scores, labels) if keep != (s > 0)) + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-6


def test_likelihood_prefers_held_out_order(make_docs):
    chosen = random.Random(3)

    def sentence():  # made-up grammar: every noun follows "the", every verb a noun
        return " ".join(f"the {chosen.choice(['cat', 'dog', 'cow'])} {chosen.choice(['eats', 'sees'])}" for _ in range(20))

    frequent, network = train_network(make_docs([]).sparkSession, make_docs([(i, sentence()) for i in range(300)] + [(999, None)]))
    held_out = [sentence() for _ in range(20)]
    shuffled = [" ".join(chosen.sample(text.split(), 60)) for text in held_out]
    rows = [*enumerate(held_out), *enumerate(shuffled, 100), (200, None), (201, " ")]
    found = {r.doc_id: r for r in score_documents(make_docs(rows), frequent, network).collect()}
    assert all(found[i].log_likelihood > found[100 + i].log_likelihood for i in range(20))
    assert (found[200].n_tokens, found[200].log_likelihood, found[201].mean_log_likelihood) == (0, 0.0, None)
    assert zlib.crc32(network.pack()) == zlib.crc32(type(network).unpack(network.pack()).pack())


def test_likelihood_knows_rare_words_and_distant_neighbours(make_docs):
    chosen = random.Random(8)
    filler = " ".join(f"filler{i}" for i in range(200))

    def sentence(same):  # made-up grammar: the colour is named again two words later
        pairs = [chosen.sample(["red", "blue", "green"], 2) for _ in range(20)]
        return " ".join(f"{a} and {a if same else b} stop stop stop" for a, b in pairs)

    docs = [(i, f"{sentence(True)} {filler} {filler}") for i in range(300)]
    docs += [(2000 + i, "seldom-ing") for i in range(50)]
    words, network = train_network(make_docs([]).sparkSession, make_docs(docs))
    rows = [(1, "red and seldom-ing stop"), (2, "red and gibberish-ing stop")]
    rows += [(10 + i, sentence(True)) for i in range(9)] + [(20 + i, sentence(False)) for i in range(9)]
    found = {r.doc_id: r.log_likelihood for r in score_documents(make_docs(rows), words, network).collect()}
    assert abs(found[1] - found[2] - np.log(50)) < 1e-6
    assert min(found[10 + i] for i in range(9)) > max(found[20 + i] for i in range(9))
