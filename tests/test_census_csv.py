from lakeforge.sources.census import read_headed_csv


def test_names_types_and_values_come_from_the_files(spark, tmp_path):
    rows = ['1,-5,007," a ""b"", \\ ",?,', '2,,08,"x\r\ny\nz","",""', '2,12,1e3,é 字\t,\\,99999999999999999999', ' 3,0,x, ?,"a,b",1']
    for i, part in enumerate((rows[:2], rows[2:3], rows[3:], [])):
        (tmp_path / f"{i}.csv").write_bytes("\n".join(["person-id,age,capital-gain-code,marital-status,a b,n", *part, ""]).encode())
    df = read_headed_csv(spark, str(tmp_path))
    assert df.dtypes == [("person_id", "string"), ("age", "bigint"), ("capital_gain_code", "string"), ("marital_status", "string"),
                         ("a b", "string"), ("n", "string")]
    assert sorted(map(tuple, df.collect()), key=lambda r: r[2]) == [
        ("1", -5, "007", ' a "b", \\ ', "?", None), ("2", None, "08", "x\r\ny\nz", None, None),
        ("2", 12, "1e3", "é 字\t", "\\", "99999999999999999999"), (" 3", 0, "x", " ?", "a,b", "1")]
