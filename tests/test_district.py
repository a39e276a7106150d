import pytest

from ledgerline.plans import district
from ledgerline.sources.district import SELECTED_COLUMNS, decode_district_files, detect_encoding, detect_file_encodings, intake_district_files

HEADER = ",".join(["기준_년분기_코드", *SELECTED_COLUMNS])


def _file(encoding, name="똠길"):
    """A made-up district file for the test, with a syllable outside EUC-KR by default."""
    lines = [HEADER, f"20241,{name},역세권,SV1,\"한식, 분식\",100,52,48,10,20,30",
             f"20241, {name} ,역세권,SV1,한식,-,5,5,1,2,", f"20241,{name},관광권,SV2,카페,2e13,0,0,0,0,0",
             f"20241,{name},관광권,SV2,카페,7,1,1,1,1,1"]
    return ("\r\n".join(lines) + "\r\n").encode(encoding)


def test_detect_candidates_in_order():
    assert detect_encoding(_file("utf-8-sig")) == "utf-8-sig"
    assert detect_encoding(_file("cp949")) == "cp949"
    assert detect_encoding(_file("euc-kr", "가길")) == "cp949"
    assert detect_encoding(b"\xff\xfe\x00\x81\x82") is None


def test_decode_rows(spark):
    files = spark.createDataFrame([(1, bytearray(_file("cp949"))), (2, bytearray(b"\xff\xfe\x00\x81")),
                                   (3, bytearray(_file("utf-8-sig")))], "file_id bigint, content binary")
    enc = {r["file_id"]: r["encoding"] for r in detect_file_encodings(files).collect()}
    assert enc == {1: "cp949", 2: None, 3: "utf-8-sig"}
    rows = decode_district_files(files).where("file_id = 1").orderBy("row_no").collect()
    assert len(rows) == 4 and rows[0]["상권_코드_명"] == "똠길" and rows[0]["서비스_업종_코드_명"] == "한식, 분식"
    assert rows[1]["당월_매출_금액"] is None and rows[1]["연령대_30_매출_금액"] is None
    assert rows[2]["당월_매출_금액"] == 2e13


def test_no_file_is_lost_unnoticed(spark):
    late = _file("cp949") + b"\r\n" * 3 + b"20241,\xff\xff\r\n"  # made up: a bad byte after the probed lines
    short = ",".join(SELECTED_COLUMNS[2:]) + "\r\n"
    files = spark.createDataFrame([(1, "a", bytearray(_file("cp949"))), (2, "b", bytearray(late)), (3, "c", bytearray(short.encode())),
                                   (4, "d", bytearray(b"\xff\xfe\x00\x81")), (5, "e", bytearray((HEADER + "\r\n").encode()))],
                                  "file_id bigint, path string, content binary")
    found = {r["file_id"]: (r["status"], r["missing_columns"], r["rows"]) for r in intake_district_files(files).collect()}
    assert found == {1: ("decoded", None, 4), 2: ("undecodable", None, 0), 3: ("missing_columns", ", ".join(sorted(SELECTED_COLUMNS[:2])), 0),
                     4: ("no_encoding", None, 0), 5: ("no_rows", None, 0)}
    assert decode_district_files(files.where("file_id <> 3")).count() == 4
    with pytest.raises(Exception, match="lacks columns"):
        decode_district_files(files).count()


def test_reports_over_decoded_files(spark, scratch):
    files = [(1, "d/20243/a.csv", _file("cp949")), (2, "d/20243/b.csv", _file("utf-8-sig")), (3, "d/20245/c.csv", _file("cp949"))]
    (spark.createDataFrame([(i, p, bytearray(b)) for i, p, b in files], "file_id bigint, path string, content binary")
     .write.parquet(f"{scratch}/district_files.parquet"))
    quarters = {tuple(r) for r in district.district_service_quarter_totals(spark, scratch).collect()}
    cafe = 2e13 + 7
    assert quarters == {("20243", "한식, 분식", 200.0, 2), ("20243", "카페", 2 * cafe, 4), (None, "한식, 분식", 100.0, 1), (None, "카페", cafe, 2)}
    top = [tuple(r) for r in district.district_top_services(spark, scratch).collect()]
    assert top == [(1, "카페", 3 * cafe), (2, "한식, 분식", 300.0)]
    bands = {r["band"]: r["total"] for r in district.district_age_band_totals(spark, scratch).collect()}
    assert bands == {"10": 3 * 12.0, "20": 3 * 23.0, "30": 3 * 31.0}
    quality = {(r["metric"], r["column_name"]): r["value"] for r in district.district_quality_report(spark, scratch).collect()}
    assert quality["rows", None] == 12 and quality["files", None] == 3 and quality["missing", "당월_매출_금액"] == 3
    assert quality["zero", "남성_매출_금액"] == 3 and quality["duplicate_rows", None] == 8


def test_padding_changes_nothing_and_empty_fields_are_missing(spark, scratch):
    rows = ["가,상,S1,한식,9,1,1,1,1,1", " 가\t,상 ,S1,　한식 ,1,1,1,1,1,1", "나,,S2,,50,1,1,1,1,1", "다,  ,S2, ,5,1,1,1,1,1", "가,상,S1,한식,9,1,1,1,1,1"]
    files = [(1, "q1", bytearray("\n".join([",".join(SELECTED_COLUMNS), *rows]).encode("cp949", "replace")))]
    spark.createDataFrame(files, "file_id bigint, path string, content binary").write.parquet(f"{scratch}/district_files.parquet")
    report = {(r["metric"], r["column_name"]): r["value"] for r in district.district_quality_report(spark, scratch).collect()}
    assert report["missing", "서비스_업종_코드_명"] == report["missing", "상권_구분_코드_명"] == 1
    assert report["rows", None] == 5 and report["duplicate_rows", None] == 1
    ranked = [tuple(r) for r in district.district_top_services(spark, scratch).collect()]
    assert any("한식" in row and 19.0 in row for row in ranked) and not any(None in row for row in ranked)
