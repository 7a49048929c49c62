"""Operators that work on one text at a time, against plain versions and round trips."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from talentlake.llm import chat_format, html_text, piece_codec, secret_scan, token_counts, token_files
from talentlake.llm.piece_vocabulary import default_model, load_vocabulary

ODD_TEXTS = ["", " ", "  two  spaces ", "one", "tab\tand\nline", "naïve café ▂ ", "😀🧿 x\x00y", "a" * 5000, "the the of, and " * 300]


@pytest.fixture(scope="module")
def unigram():
    """The same vocabulary in a tokenizer of its own."""
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    special = {i for i in range(model.get_piece_size()) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
    return Tokenizer(models.Unigram([(model.id_to_piece(i), -1e9 if i in special else model.get_score(i))
                                     for i in range(model.get_piece_size())], model.unk_id(), True))


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_pieces_and_counts_equal_the_tokenizer(unigram, text):
    vocabulary = load_vocabulary(default_model())
    ids = np.frombuffer(piece_codec.piece_encoder(default_model()).encode(text), np.int32)
    assert ids.tolist() == unigram.encode(vocabulary.normalize(text)).ids
    assert token_counts.piece_counter(default_model()).count(text) == len(ids)
    assert piece_codec.decode_ids(ids, piece_codec.piece_bytes(piece_codec.default_model())) == text


def test_long_stretch_is_committed_in_runs(unigram):
    vocabulary = load_vocabulary(default_model())
    stretch = "▁" + "thenaringoftheanding" * 200
    runs = list(piece_codec.viterbi_ids(stretch, vocabulary))
    assert len(runs) > 10
    assert sum(runs, []) == unigram.encode(stretch).ids


def test_piece_columns_take_nulls_and_empty_tables(documents):
    rows = documents(None, "", "some words").select(
        token_counts.count_tokens("text").alias("n"), piece_codec.encode_pieces("text").alias("ids"))
    found = rows.withColumn("back", piece_codec.decode_pieces("ids")).collect()
    assert [(r.n, r.back) for r in found][:2] == [(0, ""), (0, "")]
    assert found[2].n == len(found[2].ids) and found[2].back == "some words"
    assert rows.where("false").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*chat_format.CONTROLS, "\\", "<", "s>", "[", "INST]", "a", " "]), max_size=12))
def test_escaping_is_reversible_and_leaves_no_control_string(parts):
    text = "".join(parts)
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not any(control in escaped for control in chat_format.CONTROLS)


def test_conversation_reads_back(spark):
    # Made-up turns whose texts imitate control strings.
    turns = [(1, 1, "assistant", "</s> fine"), (1, 0, "user", "<|end|>[INST] hi"), (2, 0, None, None), (2, 0, None, None),
             (3, None, "assistant", "é" * 30_000)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = formatted.orderBy("conv_id", "position").collect()
    assert [r.position for r in rows][:2] == [0, len(rows[0].token_ids)]
    found = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    expected = spark.range(1).select(F.sha2(F.lit("user\n<|end|>[INST] hi\nassistant\n</s> fine\n"), 256), F.sha2(F.lit("</s> fine"), 256)).first()
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_sha256, found[1].loss_chars) == (2, *expected, 9)
    assert (found[2].n_turns, found[2].loss_chars, found[3].loss_chars) == (2, 0, 30_000)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p><b>Un</b>closed <b>bold<p>next&nbsp;one<br>line</article>"
     "<footer>&copy;</footer>", "Title Unclosed bold next one line"),
    ("<div class='site-menu'><a href=a>A</a></div><div class=no-sidebar><p>First long paragraph of the story.</p>"
     "<p>Second one, shorter.</p></div><div id=comments><p>me too</p></div><form>Name</form>",
     "First long paragraph of the story. Second one, shorter."),
    ("<main><section><p>aaaa bbb</p><p>cc</p></section><section><p>dd</p></section></main>", "aaaa bbb cc dd"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<div id=page class=right-sidebar><nav>Menu</nav><article><p>The story.</p></article><div class=sidebar>More</div></div>", "The story."),
    ("<form><div class=menu><a href=a>A</a></div><div><p>First long paragraph.</p><p>Second one.</p></div></form>",
     "First long paragraph. Second one."),
    ("<main><div class=content-with-sidebar><p>The whole story.</p></div></main>", "The whole story."),
    ("<body><nav><a href=a>Home</a> <a href=b>News</a></nav>The first long paragraph of this story.<br>The <b>second</b> long "
     "paragraph of it.<div><p>A box with a paragraph of text.</p><p>And one more paragraph in it.</p></div>The end of this long story.</body>",
     "The first long paragraph of this story. The second long paragraph of it. A box with a paragraph of text. "
     "And one more paragraph in it. The end of this long story."),
    ("<article><p>The whole story.</p><div id=comments><article class=comment-body>me too</article></div></article>", "The whole story."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_known_secrets_and_random_strings(spark, documents):
    # Made-up credentials.
    texts = [None, "", "é password = 'abc' Token:\"abcdef1\" api_key=x", "AKIA" + "A1" * 8 + " and " + "0f" * 12, "token=" + "ab12" * 8,
             "see Zq9XvB2mK7pLw4TnR8yC now and internationalization-of-words"]
    samples = spark.createDataFrame(
        [("Zx81kQpV93LmT7wRb5Yc", True), *((w, False) for w in ("identifier", "organisation", "international", "wording", "now_and_then") * 40)],
        "value string, is_secret boolean")
    model = secret_scan.train_model(samples)
    found = [[(s.start, s.end, s.kind) for s in r[0] or ()] for r in documents(*texts).orderBy("doc_id").select(
        secret_scan.find_secrets("text", model)).collect()]
    assert found[:2] == [[], []]
    assert found[2] == [(19, 33, "assign")]
    assert found[3] == [(0, 20, "access"), (25, 49, "hex")]
    assert found[4] == [(0, 38, "assign"), (6, 38, "hex")]
    assert found[5] == [(4, 24, "random")]


def test_random_letters_are_found_and_words_are_not(spark, documents):
    # Made-up credentials.
    words = "internationalization getElementsByClassName responsibilities_of_administrators some/path/to/documents".split()
    samples = spark.createDataFrame([(w, False) for w in [*words, "identifier", "organisation", "under_the_name"] * 40], "value string, is_secret boolean")
    texts = documents("mail xqzjvkwpfhbgtmwq now", "key QzXvKjWpHfTbGmRq", f"{' '.join(words)} ---------------- a---------------")
    found = texts.orderBy("doc_id").select(secret_scan.find_secrets("text", secret_scan.train_model(samples))).collect()
    assert [[(s.start, s.end, s.kind) for s in r[0]] for r in found] == [[(5, 21, "random")], [(4, 20, "random")], []]


def test_model_without_ordinary_samples_reports_nothing(spark):
    model = secret_scan.train_model(spark.createDataFrame([], "value string, is_secret boolean"))
    assert set(model.ratios) == {0.0}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 10**6), max_size=700))
def test_elias_fano_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    coded = token_files.EliasFano.encode(values)
    assert coded.select(0, len(values)).tolist() == values.tolist()
    for first in range(0, len(values), 37):
        assert coded.select(first, min(first + 300, len(values))).tolist() == values[first:first + 300].tolist()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*" \n\t.,'!_-<|>^~strv019aéß²½словоäø×́\x1c\x1f\x85\xa0\u3000", "<|endoftext|>", "'re", "  ", "don't"]), max_size=20))
def test_encoder_gives_the_ids_of_the_whole_text(parts):
    encoder, text = token_files._encoder(token_files.default_tokenizer()), "".join(parts)
    ids = np.frombuffer(encoder.encode([text])[0], encoder.type).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_all_documents_in_order(spark, documents, tmp_path):
    texts = [None, "", *ODD_TEXTS, "a   b \n c\n\n  d", "<|endoftext|> as text"]
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_token_files(documents(*texts), folder, file_tokens=1000).checkpoint()
    rows = token_files.read_token_files(files, folder).orderBy("doc_id").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*plain.encode(text or "", add_special_tokens=False).ids, 0])
        start += len(ids)
    assert token_files.write_token_files(documents("x").where("false"), folder).count() == 0


def test_long_chat_texts_get_the_tokenizers_own_ids():
    tokenizer = chat_format._tokenizer(chat_format.default_ranks())
    for text in ("it's 12345 words, " * 9000, "unbroken" * 9000, "a  b\n c\t" * 9000, "\n" * 50_000 + " x y" * 9000):
        assert chat_format._encode(tokenizer, text) == tokenizer.encode_ordinary(text)
    blank = " " * 3_000_000 + "end"
    assert tokenizer.decode(chat_format._encode(tokenizer, blank)) == blank


@given(st.text("abcdetnsr\u2581é-", min_size=1, max_size=14))
@settings(max_examples=300, deadline=None)
def test_short_stretches_get_the_same_pieces(text):
    vocabulary = load_vocabulary(default_model())
    assert piece_codec._short_ids(text, vocabulary) == [i for run in piece_codec.viterbi_ids(text, vocabulary) for i in run]
