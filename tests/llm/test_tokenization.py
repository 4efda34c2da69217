import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tallywheel.llm import jobs
from tallywheel.llm.piece_model import PieceType, PieceModel
from tallywheel.llm.piece_transducer import PieceTransducer
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Protobuf fields appended to a model file override existing values, giving model variants without retraining.
AS_UNIGRAM = b"\x12\x02\x18\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x06\x18\x01\x20\x01\x28\x01"
PIECE_ACROSS_WORDS = b"\x0a\x0d\x0a\x06" + "e▁th".encode() + b"\x15\x00\x00\x80\xbf"
NFKC = sentencepiece.SentencePieceNormalizer(
    rule_name="nmt_nfkc"
).serialized_model_proto()

TOKENIZER_EDGE_CASES = [
    *filter(None, EDGE_CASE_TEXTS),
    "",
    " ",
    " a",
    "a  b   ",
    "▁a▁▁b▁",
    "<s> <0x41> <unk>",
    "ﬁ ①Ａ e\u0301 \u200b ㍿",
]
TOKENIZER_EDGE_CASES += [
    character * count for character in " =-a." for count in range(1, 40)
]


def read_model_bytes():
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_MODEL_FILE).read_bytes()


def both(extra_fields=b""):
    model_bytes = read_model_bytes() + extra_fields
    return PieceTransducer(
        PieceModel.parse(model_bytes)
    ), sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def serialize_piece(piece, piece_type):
    entry = bytes([0x0A, len(piece.encode()), *piece.encode(), 0x18, piece_type])
    return bytes([0x0A, len(entry), *entry])


def random_piece_texts(processor, count):
    """Concatenate random vocabulary pieces to cover combinations that are rare in natural text."""
    rng = random.Random(0)
    id_sequences = (
        rng.choices(range(259, rng.choice([700, 5000, 32_000])), k=rng.randint(1, 9))
        for _ in range(count)
    )
    return [
        "".join(processor.id_to_piece(ids)).replace("▁", rng.choice(["", " "]))
        for ids in id_sequences
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


@pytest.mark.parametrize(
    "addition",
    [b"", NO_DUMMY_PREFIX, PIECE_ACROSS_WORDS, NFKC + REMOVE_EXTRA_WHITESPACE],
    ids=["standard", "no prefix", "across words", "normalising"],
)
def test_bpe_encoding_matches_sentencepiece(addition):
    transducer, reference = both(addition)
    texts = (
        TOKENIZER_EDGE_CASES
        + ["see the theme, bathe thus"]
        + random_piece_texts(reference, 20_000)
    )
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize(
    "addition",
    [b"", PIECE_ACROSS_WORDS, NFKC + REMOVE_EXTRA_WHITESPACE],
    ids=["standard", "across words", "normalising"],
)
def test_user_defined_pieces_match_sentencepiece(addition):
    # Synthetic symbols that overlap each other, span words, or would be changed by the normaliser.
    symbols = [
        "<turn>",
        "<turn>user",
        "user<t",
        "\n\n",
        "▁end▁of",
        "ﬁ①",
        "(a|b)*",
        "🧪",
    ]
    transducer, reference = both(
        addition
        + b"".join(
            serialize_piece(symbol, PieceType.USER_DEFINED) for symbol in symbols
        )
    )
    fragments = [
        *symbols,
        " end of",
        "end of",
        "<tu",
        "urn>",
        "user",
        "the",
        "ing",
        " ",
        "\n",
        "ﬁ",
        "①",
        "😀",
    ]
    rng = random.Random(2)
    texts = [
        "",
        "<tu",
        "rn>",
        *("".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(3000)),
    ]
    expected = reference.encode(texts)
    assert transducer.encode(pa.array(texts)).to_pylist() == expected
    assert transducer.decode(pa.array(expected)).to_pylist() == reference.decode(
        expected
    )


def test_encodes_long_text_without_spaces():
    transducer, reference = both()
    texts = ["".join(prose(0, 20_000).split()), "=" * 50_001]
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_unigram_path_scores_match_sentencepiece():
    # Exclude spaces: their score of -1e9 would cause precision loss in SentencePiece's float32 sums.
    transducer, reference = both(AS_UNIGRAM + NO_DUMMY_PREFIX)
    texts = ["".join(text.split()) for text in random_piece_texts(reference, 3000)]
    for actual_ids, expected_ids in zip(
        transducer.encode(pa.array(texts)).to_pylist(), reference.encode(texts)
    ):
        assert reference.decode(actual_ids) == reference.decode(expected_ids)
        assert sum(reference.get_score(actual_ids)) == pytest.approx(
            sum(reference.get_score(expected_ids))
        )


def test_decoding_random_ids_matches_sentencepiece():
    transducer, reference = both()
    rng = random.Random(1)
    id_sequences = [
        rng.choices(range(rng.choice([5, 300, 32_000])), k=rng.randint(1, 8))
        for _ in range(3000)
    ]
    assert transducer.decode(pa.array(id_sequences)).to_pylist() == reference.decode(
        id_sequences
    )


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(read_model_bytes() + serialize_piece("<m>", PieceType.UNUSED))


def test_edge_case_duplicate_and_long_texts_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 200_000)]
    tokenized_df = tokenizer.tokenize(
        with_conflicting_columns(documents(spark, texts), "result", "token_ids")
    )
    rows = tokenized_df.withColumns(
        {"decoded": tokenizer.decode(), "encoded": tokenizer.encode()}
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(
        row.round_trip and row.encoded == row.token_ids and row.result == "mine"
        for row in rows
    )


def test_handles_lossy_text_invalid_ids_and_empty_input(spark, tokenizer):
    assert not tokenizer.tokenize(documents(spark, ["a▁b"])).first().round_trip
    token_ids_df = create_small_df(
        spark, [(None,), ([],), ([-1, None, 32_000],)], "token_ids array<int>"
    )
    assert [text for text, in token_ids_df.select(tokenizer.decode()).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]
    assert tokenizer.tokenize(documents(spark, [])).collect() == []


def test_job_matches_sentencepiece(spark, medium_dir):
    reference = sentencepiece.SentencePieceProcessor(model_proto=read_model_bytes())
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    actual = jobs.tokenize_documents(spark, medium_dir).filter("round_trip").collect()
    assert {row.doc_id: row.token_ids for row in actual} == {
        row.doc_id: reference.encode(row.text) for row in docs
    }
