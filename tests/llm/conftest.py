import pytest

from tillstar.llm.set_join import SetJoin


@pytest.fixture
def travellers(monkeypatch) -> list[int]:
    """Record how many probe rows each similarity join sends to other tiles."""
    probe_counts, original_visits = [], SetJoin.visits

    def record_probe_count(join, indexed_df, probe_df):
        probe_counts.append(probe_df.count())
        return original_visits(join, indexed_df, probe_df)

    monkeypatch.setattr(SetJoin, "visits", record_probe_count)
    return probe_counts
