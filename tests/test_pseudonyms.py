import pytest

from servicebay.operators.pseudonyms import PERSONAL, pseudonymised, replacements
from servicebay.schema import TABLES
from servicebay.sources import Tables


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_copy_hides_values_and_keeps_the_rest(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    copy = pseudonymised(t, "made up for the test")
    for table, personal in PERSONAL.items():
        key = TABLES[table].key
        before = sorted((r.asDict() for r in t.get(table).collect()), key=lambda r: r[key])
        after = sorted((r.asDict() for r in copy.get(table).collect()), key=lambda r: r[key])
        assert [{k: v for k, v in r.items() if k not in personal} for r in before] == [
            {k: v for k, v in r.items() if k not in personal} for r in after]
        for column in personal:
            pairs = {(b[column], a[column]) for b, a in zip(before, after)}
            olds, news = {b for b, _ in pairs}, {a for _, a in pairs}
            assert len(pairs) == len(olds) == len(news) and (None in olds) == ((None, None) in pairs)
            assert not (olds & news) - {None}
            assert all(a is None or 0 < len(a.strip()) <= TABLES[table].lengths[column] for a in news)
    found = {tuple(r) for r in replacements(copy).collect()}
    assert found == {tuple(r) for r in replacements(pseudonymised(t, "made up for the test")).collect()}
    assert not {r[3] for r in found} & {r.replacement for r in replacements(pseudonymised(t, "another")).collect()}
