from probelake.functions.json_edge import (breakdown_from_json, breakdown_to_json, regions_from_json,
                                           regions_to_json)


def test_tolerant_decoding(spark):
    rows = [("null",), ("",), (None,), ("not json",), ('["us-east-1","eu-west-1"]',), ('{"a":1}',)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(regions_from_json(df.t)).collect()]
    assert got == [[], [], [], [], ["eu-west-1", "us-east-1"], []]
    b = spark.createDataFrame([('{"timeout":["us","eu"]}',), ("null",), ("[]",)], "t string")
    got = [r[0] for r in b.select(breakdown_from_json(b.t)).collect()]
    assert got == [{"timeout": ["eu", "us"]}, {}, {}]


def test_round_trip(spark):
    df = spark.createDataFrame([(["us", "eu"], {"timeout": ["us"]}), (None, None)],
                               "r array<string>, b map<string,array<string>>")
    out = df.select(regions_to_json(df.r).alias("r"), breakdown_to_json(df.b).alias("b"))
    assert [tuple(x) for x in out.collect()] == [('["eu","us"]', '{"timeout":["us"]}'), ("[]", "{}")]
    back = out.select(regions_from_json(out.r), breakdown_from_json(out.b)).collect()
    assert [tuple(x) for x in back] == [(["eu", "us"], {"timeout": ["us"]}), ([], {})]
