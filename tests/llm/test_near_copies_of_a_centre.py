"""Groups whose members are alike only through one text in their middle."""

from quantlake.llm.near_dedup import near_duplicates


def test_copies_edited_in_different_places_are_one_group(spark):
    base = [f"word{n}" for n in range(400)]
    rows = [(99, " ".join(base)), (100, "another text that has nothing in common with them")]
    for copy in range(30):
        # Eight words of each copy are replaced: 356 of 436 shingles are shared with the base, 316 of 476 with other copies.
        words = list(base)
        for place in range(copy + 5, 400 - 10, 50):
            words[place] = f"other{copy}"
        rows.append((copy, " ".join(words)))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict.fromkeys([*range(30), 99], 0), 100: 100}
