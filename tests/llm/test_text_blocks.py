import pyarrow as pa

from lakemend.llm import text_blocks


def test_parts_keep_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(text_blocks, "PART_BYTES", 10)
    texts = ["", None, "four", "sixsix", "é" * 20, "a", None, "b" * 10, "c"]
    batches = [pa.record_batch({"text": pa.array(t, pa.string())}) for t in (texts, [], texts[2:5])]
    parts = [p.column("text").to_pylist() for p in text_blocks.text_parts(iter(batches), "text")]
    assert sum(parts, []) == texts + texts[2:5]
    assert all(len(p) == 1 or sum(len((t or "").encode()) for t in p) <= 10 for p in parts)
