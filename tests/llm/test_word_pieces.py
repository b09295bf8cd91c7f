"""Test the WordPiece automaton against the tokenizers library's WordPiece model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from larder.llm.corpus import tokenizer_file
from larder.llm.queries import word_piece_counts
from larder.llm.word_pieces import WordPieceTokenizer, read_pieces
from tests.llm.corpora import documents, read_texts, split_words
from tests.support import collect_tuples

PIECES = st.lists(st.text("abé", min_size=1, max_size=4), max_size=14)


def make_reference_counter(initial_pieces, continuation_pieces):
    """Return a function that counts a word's pieces, returning 0 for an unknown word."""
    vocab = dict.fromkeys(
        [
            "[unknown word]",
            *initial_pieces,
            *(f"\n{piece}" for piece in continuation_pieces),
        ]
    )
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocab)},
        unk_token="[unknown word]",
        continuing_subword_prefix="\n",
        max_input_chars_per_word=10**6,
    )
    return lambda word: sum(token.id > 0 for token in model.tokenize(word))


@settings(deadline=None, database=None, max_examples=300)
@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=12), min_size=8))
def test_piece_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    count = WordPieceTokenizer(initial_pieces, continuation_pieces).count
    reference_count = make_reference_counter(initial_pieces, continuation_pieces)
    assert list(map(count, words)) == list(map(reference_count, words))


def test_word_piece_counts_match_reference_for_every_document(spark, small_shop):
    reference_count = make_reference_counter(
        *read_pieces(tokenizer_file("piece_bpe_32k.model"))
    )
    counts_by_doc = {
        doc_id: list(map(reference_count, split_words(text)))
        for doc_id, text in read_texts(small_shop).items()
    }
    assert collect_tuples(word_piece_counts(spark, small_shop)) == [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in counts_by_doc.items()
    ]


def test_handles_edge_case_texts_and_very_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counts = (
        WordPieceTokenizer.load(str(tmp_path / "vocab.txt"))
        .counts("text")
        .alias("counts")
    )
    docs = documents(
        spark, [None, " ", "abcdz abcz\tabcdx", "a" + "b" * 300_000, "b", "b"]
    )
    assert collect_tuples(
        docs.select("doc_id", counts).select("doc_id", "counts.*")
    ) == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 3, 6, 1),
        (3, 1, 300_001, 0),
        (4, 1, 1, 1),
        (5, 1, 1, 1),
    ]
    assert collect_tuples(documents(spark, []).select(counts)) == []
