import pyarrow as pa

from quantlake.llm.tables import in_parts


def test_parts_hold_few_bytes_or_one_long_value():
    texts = ["aa", None, "bbb", "c" * 50, "", "dddd", "é"]
    batches = [pa.record_batch({"i": list(range(7)), "text": texts}), pa.record_batch({"i": [7], "text": ["x"]})]
    parts = list(in_parts([batches[0], batches[0].slice(0, 0), batches[1]], "text", 5))
    assert [part["i"].to_pylist() for part in parts] == [[0, 1, 2], [3], [4, 5], [6], [7]]
    assert [value for part in parts for value in part["text"].to_pylist()] == [*texts, "x"]
    assert all(part.num_rows == 1 or sum(len((t or "").encode()) for t in part["text"].to_pylist()) <= 5 for part in parts)
