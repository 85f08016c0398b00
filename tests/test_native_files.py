"""Native text files: accident exports in varying encodings, headerless daily ping files,
traffic-centre incident exports, and the labelled set written back in accident layout.

Every record here is made up for the test.
"""

import os

from slowlink.plans.deliveries import land_delivery
from slowlink.sources import accidents as acc
from slowlink.sources import incidents as inc
from slowlink.sources import pings as pg

HEADER = ("acdnt_no,acdnt_year,acdnt_dd_dc,dfk_dc,occrrnc_time_dc,legaldong_name,acdnt_hdc,"
          "acdnt_dc,x_crdnt_crdnt,y_crdnt_crdnt,wether_sttus_dc,road_stle_dc,dprs_cnt,sep_cnt,"
          "slp_cnt")
RECORDS = [
    "2024030400000001,2024,2024-03-04,월,14시,가나동,차대차,추돌 사고 rear collision,958000.5,1950000.25,맑음,교차로,0,1,2",
    "2024030500000002,2024,2024-03-05,화, 09시,다라동,차대사람,보행자 사고,958100.0,1950100.0,흐림,단일로,0,0,1",
]


def write_text(path, text, encoding):
    with open(path, "w", encoding=encoding, newline="\n") as fh:
        fh.write(text)


def test_accident_files_of_mixed_encodings(spark, workdir):
    folder = os.path.join(workdir, "acc")
    os.makedirs(folder)
    write_text(os.path.join(folder, "a.csv"), HEADER + "\n" + RECORDS[0] + "\n", "cp949")
    write_text(os.path.join(folder, "b.csv"), HEADER + "\n" + RECORDS[1] + "\n", "utf-8")
    got = {r["acdnt_no"]: r for r in acc.read_accident_files(spark, folder).collect()}
    assert got["2024030400000001"]["dfk_dc"] == "월"
    assert got["2024030400000001"]["acdnt_dc"] == "추돌 사고 rear collision"
    assert got["2024030500000002"]["legaldong_name"] == "다라동"
    events = {r["event_id"]: r for r in
              acc.accident_events(acc.read_accident_files(spark, folder)).collect()}
    assert events["2024030400000001"]["hour"] == 14
    assert events["2024030500000002"]["t0"] == 1709596800


def test_accident_csv_in_euc_kr(spark, workdir):
    path = os.path.join(workdir, "acc_euc.csv")
    write_text(path, HEADER + "\n" + RECORDS[1] + "\n", "euc-kr")
    row = acc.read_accident_csv(spark, path, "EUC-KR").collect()[0]
    assert row["acdnt_hdc"] == "차대사람" and row["sep_cnt"] == 0


def test_headerless_daily_ping_files(spark, workdir):
    folder = os.path.join(workdir, "pings")
    os.makedirs(folder)
    write_text(os.path.join(folder, "alltraj_20240304.txt"),
               "T000000000001,1709510400,958000.1,1950000.2,1234567890,35.5\n"
               "T000000000001,1709510460,958010.1,1950010.2,-1,30.0\n"
               "T000000000002,1709596810,958020.1,1950020.2,1234567891,\n", "utf-8")
    write_text(os.path.join(folder, "alltraj_20240305.txt"),
               "T000000000003,1709597000,958030.1,1950030.2,1234567890,0.0\n", "utf-8")
    landed = pg.land_pings(pg.read_ping_csv(spark, os.path.join(folder, "alltraj_*.txt")))
    got = sorted((str(r["day"]), r["trip_id"], r["link_id"], r["speed"]) for r in landed.collect())
    assert got == [("2024-03-04", "T000000000001", "1234567890", 35.5),
                   ("2024-03-04", "T000000000002", "1234567891", None),
                   ("2024-03-05", "T000000000003", "1234567890", 0.0)]


def test_labelled_files_keep_equal_records_apart(spark, workdir):
    path = os.path.join(workdir, "labelled_20240304.csv")
    record = "958000.5, 09시,1234567890,2024-03-04,1950000.25,a further column\n"
    write_text(path, "x_crdnt_crdnt,occrrnc_time_dc,link_id,acdnt_dd_dc,y_crdnt_crdnt,비고\n"
               + record * 2 + ",,,,,\n", "euc-kr")
    rows = inc.read_labelled_csv(spark, path).collect()
    assert len({r["event_id"] for r in rows}) == 3
    assert [(r["hour"], r["t0"], r["x"], r["y"], r["answer_link"]) for r in rows] == \
        [(9, 1709510400, 958000.5, 1950000.25, "1234567890")] * 2 + [(None,) * 5]


def test_delivery_with_a_layout_of_its_own_in_each_file(spark, workdir):
    folder, out = os.path.join(workdir, "delivery"), os.path.join(workdir, "out")
    os.makedirs(folder)
    write_text(os.path.join(folder, "alltraj_20240304.txt"),
               "T1,1709510400,958000.1,1950000.2,1234567890,35.5\n" * 2
               + "T1,1709510460,958010.1,1950010.2,-1,30.0\n", "utf-8")
    write_text(os.path.join(folder, "20240304.csv"),
               HEADER + "\n" + RECORDS[0] + "\n" + RECORDS[0] + "\n", "cp949")
    # other order, a further column, and text with a line break, a comma and quotes
    write_text(os.path.join(folder, "20240305.csv"),
               "﻿acdnt_dc,비고,y_crdnt_crdnt,x_crdnt_crdnt,occrrnc_time_dc,acdnt_dd_dc,acdnt_no\n"
               '"first line\nsecond, ""quoted""",x,1950100.0,958100.0, 9 시 ,2024-03-05,A1\n'
               ',,,958100.0,10시,2024-03-05,A2\n', "utf-8")
    write_text(os.path.join(folder, "gt_20240304.csv"),
               "X,Y,거리,돌발일시,링크아이디,incident_id\n"
               "127.5,38.0,12.5,2024-03-04 14:37:05,1234567890,5\n"
               "127.5,38.0,,2024-03-04 15:00:00,1234567890,6\n", "utf-8")
    write_text(os.path.join(folder, "gt_20240306.csv"),
               "incident_type,링크아이디,돌발일시,거리,Y,X\n"
               '"a ""b"",\nc",1234567891,2024-03-06 00:10:00,1,37.5,127.0\n', "utf-8")
    for _ in range(2):  # a rerun replaces what it landed
        report = {r["file"]: tuple(r)[1:] for r in land_delivery(spark, folder, out).collect()}
        assert report == {
            "alltraj_20240304.txt": (3, 2, 1709510400, 1709510400),
            "20240304.csv": (2, 1, 1709528400, 1709528400),
            "20240305.csv": (2, 1, 1709596800, 1709596800),
            "gt_20240304.csv": (2, 1, 1709528400, 1709528400),
            "gt_20240306.csv": (1, 1, 1709650800, 1709650800)}
    assert {r["acdnt_no"]: r["reason"] for r in
            spark.read.parquet(f"{out}/events_quarantine").collect()} == {"A2": "missing_xy"}
    text = acc.read_accident_files(spark, folder, file_glob="20240305.csv").collect()
    assert text[0]["acdnt_dc"] == 'first line\nsecond, "quoted"'


def test_empty_delivery(spark, workdir):
    folder = os.path.join(workdir, "nothing")
    os.makedirs(folder)
    assert land_delivery(spark, folder, os.path.join(workdir, "out")).collect() == []
