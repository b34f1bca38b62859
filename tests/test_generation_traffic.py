"""Test that multi-pass text generation does not repeat shuffles across passes."""

from tests.support import corpora
from tests.support.compare import collect_sorted
from tests.support.traffic import shuffle_traffic
from wordloom.models import generation


def test_passes_shuffle_pending_lines_without_reshuffling_transitions(
    spark, monkeypatch
):
    texts = [[corpora.word(1000 * pos + n) for pos in range(8)] for n in range(1000)]
    lines = spark.createDataFrame(
        [(" ".join(words),) for words in texts], "line string"
    )
    transitions, _ = generation._number_steps(lines)
    monkeypatch.setattr(generation, "_number_steps", lambda _: (transitions, 20))
    monkeypatch.setattr(generation, "PAGE_TICKETS", 1000)
    original_as_table = generation.as_table
    shuffle_rows_per_pass = []

    def as_table_with_metrics(*args):
        with shuffle_traffic(spark) as metrics:
            table = original_as_table(*args)
        shuffle_rows_per_pass.append(metrics.n_rows)
        return table

    monkeypatch.setattr(generation, "as_table", as_table_with_metrics)
    generated = dict(collect_sorted(generation.generate_lines(lines, common_steps=1)))
    assert list(generated) == list(range(1, 21)) and all(
        words in texts for words in generated.values()
    )
    assert len(shuffle_rows_per_pass) > 5 and max(shuffle_rows_per_pass[2:]) <= 20
