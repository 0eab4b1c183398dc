"""Small edge-case tables for tests. All rows, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from feedlens.functions.times import DAY_MS
from feedlens.plans.inputs import AS_OF_MS
from tests.support import make_line_rows

AS_OF = datetime.fromtimestamp(AS_OF_MS / 1000, UTC)
BOX_RECORD_DELIMITER = "2019-02-01 "
# Sorts after every other character here by code point, but before U+FF5E in UTF-16.
NON_BMP_CHAR = "\U0001f600"


def make_event(device_id, newsid, ms_ago, feed="news", pday="20190130", **columns):
    ts = str(AS_OF_MS - ms_ago) if isinstance(ms_ago, int) else ms_ago
    return dict(
        device_id=device_id, newsid=newsid, ts=ts, feed=feed, pday=pday, **columns
    )


def make_metadata_row(newsid, feed="news", publisher="wire", **keys):
    time_fields = {
        "publishTime": AS_OF_MS - DAY_MS,
        "expire": AS_OF_MS + DAY_MS,
        "timestamp": 1,
    }
    return (
        feed,
        "20190130",
        json.dumps({"id": newsid, "from": publisher} | time_fields | keys),
    )


def make_broker_record(topic, partition, offset, seconds_ago, value):
    payload = json.dumps(value) if isinstance(value, dict) else value
    return (
        topic,
        partition,
        offset,
        AS_OF - timedelta(seconds=seconds_ago),
        None,
        payload,
    )


def make_access_log_line(
    ip="10.0.0.1", time="30/Jan/2019:10:00:00 +0000", size="10", referrer="-", path="/a"
):
    return f'{ip} - - [{time}] "GET {path} HTTP/1.1" 200 {size} "{referrer}" "Agent/1 (x; y)"'


def make_ip_range_line(start, end, city, x="1.0", y="2.0"):
    return f"a|b|{start}|{end}|c|d|province|{city}||operator|0|e|f|{x}|{y}"


_INVALID_EVENTS = [
    make_event(None, "n1", 5),
    make_event("", "n1", 5),
    make_event("d1", None, 5),
    make_event("d1", "", 5),
    *[
        make_event("no-clock", "n1", ts)
        for ts in (None, "", "null", "-5", "+5", " 5", "5\n", "1.5E12")
    ],
    make_event("no-clock", "n1", "12345678901234"),
    make_event("no-clock", "n1", "١٢٣"),
]
_CHAINED_ID_EVENTS = [
    make_event(
        f"chain-{n:02d}",
        "n1",
        "null",
        dhid=f"install-{n // 2}",
        imei=f"phone-{(n + 1) // 2}",
    )
    for n in range(12)
]
_PAGE_POSITIONS = [
    {"visit_token": "a", "page_no": "1", "pos": "0"},
    {"visit_token": "a", "page_no": "01", "pos": "0"},
    {"visit_token": "a", "page_no": "10", "pos": "null"},
    {"visit_token": "b", "page_no": "-1", "pos": "3\n"},
    {"visit_token": "", "page_no": "9", "pos": "9999999999"},
    {"visit_token": None, "page_no": "2", "pos": "5"},
]
CLICKS = [
    *_INVALID_EVENTS,
    *_CHAINED_ID_EVENTS[::2],
    *[make_event("d1", "n1", DAY_MS, ip="0.0.0.15", dhid="same")] * 3,
    make_event("d1", "n1", 9 * DAY_MS, pday="20190122", ip="0.0.0.150"),
    make_event("d1", "n2", DAY_MS + 1, pday="20190131", ip="0.0.0.15"),
    make_event("D1", "n2", 0, ip="0.0.1.0", imei="same"),
    make_event("d1 ", "n3", -3 * DAY_MS, ip="0.0.0.15", imei="000"),
    make_event("d2", "n3", "0000000000099", pday="20190102", imei="000"),
    make_event("d2", "n1", 8 * DAY_MS, pday="20190124", ip="300.0.0.1", imei="null"),
    make_event("d2", "no-metadata", 7, imei="null"),
    make_event(NON_BMP_CHAR, "n4", 7, ip="0.0.0.150"),
    make_event("～", "n4", 7, ip="9.9.9.9"),
    *[
        make_event("busy", f"n{n}", n * DAY_MS, pday=f"2019012{n}", ip="0.0.0.15")
        for n in range(1, 8)
    ],
    *[
        make_event(f"fan-{n}", "n1", n * 1000, ip="0.0.0.15", **_PAGE_POSITIONS[n])
        for n in range(6)
    ],
    make_event("d1", "v1", 600_001, feed="video"),
    make_event("d1", "n1", 599_000, feed="video"),
    make_event("d2", "v1", 2_000_000, feed="video"),
    make_event("d2", "n1", 2_000_000, feed="video"),
    make_event("d1", "n1", 5, feed="audio"),
]
INVIEWS = [
    *_INVALID_EVENTS,
    *_CHAINED_ID_EVENTS[1::2],
    *[make_event("d1", "n1", DAY_MS + 4000)] * 2,
    make_event("d1", "n1", 20 * DAY_MS, pday="20190131"),
    make_event("d1", "n3", 2 * DAY_MS),
    make_event("d2", "n1", 5),
    make_event("d2", "n3", "null"),
    make_event("only-looks", "n8", 5),
    make_event("only-looks", "no-metadata", 400 * DAY_MS),
    *[
        make_event("busy", f"n{n}", n * DAY_MS + 9, **_PAGE_POSITIONS[n % 6])
        for n in range(1, 9)
    ],
    *[
        make_event(f"fan-{n}", "n2", n * 1000, **_PAGE_POSITIONS[n // 2])
        for n in range(6)
    ],
    make_event("d1", "v1", 700_000, feed="video"),
    make_event("d2", "v1", 1_400_000, feed="video"),
]
_ALL_TOPICS = {
    "t64": ["1", "01"],
    "t128": [None],
    "t256": [""],
    "t512": ["7"],
    "t1000": ["7", "7"],
}
METADATA = [
    *[
        make_metadata_row(
            "n1",
            category=["A"],
            secondCate=["A/a"],
            tag=["x", "x", None],
            **_ALL_TOPICS,
        )
    ]
    * 2,
    make_metadata_row(
        "n1", category=["A"], tag=["x", None, "x"], title="same lists", timestamp=2
    ),
    make_metadata_row(
        "n1", category=["A", "B"], tag=["y"], title="tied edit", timestamp=2, t64=["1"]
    ),
    make_metadata_row("n1", publisher=" wire ", title="undated edit", timestamp=None),
    make_metadata_row(
        "n2",
        publisher="null",
        category=["A", "B"],
        tag=['q"t', "a,b", "a:b", "a_b", "", NON_BMP_CHAR],
    ),
    make_metadata_row(
        "n3", publisher="", category=["B", "B-x"], tag=["x-y", "y", "é", "é", "～"]
    ),
    make_metadata_row("n4", publisher=None, category=["C", None], tag=None, t64=["2"]),
    make_metadata_row(
        "n5",
        publisher=" null ",
        category="no list",
        tag='["still no list"]',
        secondCate=["s"],
    ),
    make_metadata_row("n6", category=["A"], tag={"no": ["list"]}, expire=AS_OF_MS),
    make_metadata_row("n7", category=["A"], tag=[], publishTime=AS_OF_MS),
    make_metadata_row(
        "n8", publisher="\twire", category=["never clicked"], publishTime=None
    ),
    make_metadata_row("n9", category=["A"], publishTime=AS_OF_MS + 1),
    make_metadata_row(
        "v1",
        feed="video",
        tag=["x"],
        outertag=["o", "o"],
        outercate=["c"],
        category=["A"],
    ),
    make_metadata_row("n1", feed="video", tag=["video only"]),
    make_metadata_row("n1", feed="audio", tag=["no such feed"]),
    make_metadata_row("", category=["A"]),
    make_metadata_row(None, category=["A"]),
    *[
        ("news", "20190130", line)
        for line in (
            "",
            "null",
            "[]",
            '[{"id":"n1","tag":["in an array"]}]',
            '{"id":"n1","tag":["cut"',
            '{"id":"n1","tag":["followed"]} by text',
            '{"id":"n1","tag":["two"]}{"id":"n2"}',
            '{"id":"n1","tag":["no" "comma"],"category":["Z"]}',
            "{'id':'n1','tag':['single quotes']}",
            '{"ID":"n1","tag":["wrong case"]}',
            ' {"id":"n7","Tag":["wrong case"],"secondCate":["\\u4e2d"]} ',
        )
    ],
]
PRIORS = [
    ("category_A_ck", 0.5, "20190131"),
    ("category_A_ck", 2.5, "20190131"),
    ("category_A_ck", float("inf"), "20190131"),
    ("category_A_ck", 9.0, "20190130"),
    ("category_B_ck", float("nan"), "20190131"),
    ("category_B_cs", 1.0, "20190131"),
    ("category_never clicked_ck", 1.0, "20190131"),
    ("tag_a_b_ck", 0.0, "20190131"),
    ("tag_x_ck", -5.0, "20190131"),
    ("tag_y_ck", None, "20190131"),
    (None, 1.0, "20190131"),
]

_SECONDS_PER_DAY = 86_400
_EVENT_PAYLOAD = {
    "deviceId": "d1",
    "deviceid": "install",
    "newsid": "n1",
    "ts": str(AS_OF_MS - 999),
}
LINES = ["a b a", "", "   ", " a", "a  b  ", "A\ta", f"{NON_BMP_CHAR} ～ é é", "a b a"]
BROKER_RECORDS = [
    make_broker_record(
        "click", 0, 1, 4 * _SECONDS_PER_DAY, _EVENT_PAYLOAD | {"deviceId": "too-early"}
    ),
    make_broker_record(
        "click", 0, 5, 3 * _SECONDS_PER_DAY, _EVENT_PAYLOAD | {"imei": "1"}
    ),
    make_broker_record(
        "click",
        0,
        6,
        5 * _SECONDS_PER_DAY,
        _EVENT_PAYLOAD | {"imei": None, "newsid": "n2"},
    ),
    make_broker_record("click", 0, 7, -60, _EVENT_PAYLOAD | {"ts": "5"}),
    make_broker_record(
        "click", 0, 8, 9, {"deviceid": "wrong-case", "newsid": "n1", "ts": "5"}
    ),
    make_broker_record("click", 0, 9, 9, _EVENT_PAYLOAD | {"ts": "null"}),
    make_broker_record(
        "click",
        1,
        1,
        3 * _SECONDS_PER_DAY + 1,
        _EVENT_PAYLOAD | {"deviceId": "idle-partition"},
    ),
    *[
        make_broker_record("inview", 0, n, 9, text)
        for n, text in enumerate([None, "", "[]", '{"ts":', "{}"])
    ],
    *[make_broker_record("inview", 1, offset, 9, _EVENT_PAYLOAD) for offset in (1, 2)],
    *[
        make_broker_record("news", 0, n, (8 - n) * _SECONDS_PER_DAY, row[2])
        for n, row in enumerate(METADATA)
    ],
    make_broker_record("news", 1, 0, 1, None),
    *[
        make_broker_record("text", n % 2, n, 60 - 3 * n, line)
        for n, line in enumerate([*LINES, None])
    ],
]
_SEND_TIMES = [
    AS_OF - timedelta(seconds=seconds_ago)
    for seconds_ago in (60, 55.001, 55, 50, 54, 51, 53, 9000)
]
TEXT_STREAM = [
    *[("socket", time, line, None) for time, line in zip(_SEND_TIMES, LINES)],
    *[("agent", time, None, line.encode()) for time, line in zip(_SEND_TIMES, LINES)],
    ("agent", AS_OF, None, b"a bro\xffken"),
    ("agent", AS_OF, "not a payload", None),
    ("socket", AS_OF, None, b"not a line"),
    ("other", AS_OF, "a", b"a"),
]
ACCESS_LOG = [
    *[make_access_log_line(referrer="http://Host.example:80/news/1?next=/x")] * 2,
    make_access_log_line(
        "10.0.0.2", "31/Jan/2019:00:30:00 +0800", "-", "https://host.example#/top"
    ),
    make_access_log_line(
        "10.0.0.2", "31/Jan/2019:23:59:59 -0330", "9" * 18, "https://ÉX.example/"
    ),
    make_access_log_line("[odd", referrer="HTTP://upper.example/a"),
    make_access_log_line(referrer=""),
    make_access_log_line(referrer="two words"),
    make_access_log_line(time="30/Feb/2019:10:00:00 +0000"),
    make_access_log_line(time="30/JAN/2019:10:00:00 +0000"),
    make_access_log_line(time="30/Jan/2019:25:00:00 +0000"),
    make_access_log_line(size="9" * 19),
    make_access_log_line(path="/a b"),
    make_access_log_line() + " ",
    make_access_log_line() + "\n",
    make_access_log_line()[:40],
    "0 1 2 3 4 5 6 7 8 9  11",
    "0 1 2 3 4 5 6 7 8 9   ",
    "",
    " leading",
]
IP_RANGES = [
    make_ip_range_line(10, 200, "outer"),
    make_ip_range_line(100, 120, "inner"),
    make_ip_range_line(100, 110, "later twin"),
    make_ip_range_line(256, 256, ""),
    make_ip_range_line(4000, 9000, "outer", x="3.0", y=""),
    make_ip_range_line(5000, 9999999999, "rest of the world"),
    make_ip_range_line(2**24, 2**24 + 2**22, "wide"),
    make_ip_range_line(160, 140, "reversed"),
    make_ip_range_line("-1", 300, "negative"),
    make_ip_range_line(150, "x", "no number"),
    make_ip_range_line(150, 150, "cut").rsplit("|", 1)[0],
    "",
]
_IP_ADDRESSES = (
    "0.0.0.9 0.0.0.10 000.00.0.010 0.0.0.100 0.0.0.111 0.0.0.121 0.0.0.150 0.0.0.200 0.0.0.201 "
    "0.0.1.0 0.0.16.0 0.0.20.0 1.64.0.0 1.64.0.1 255.255.255.255 0.0.0.256 0.0.0.0010 0.0.15 ::1"
).split()
HTTP_LOG = [
    *[
        f"20190131235959999|{ip}|host|/|agent||"
        for ip in [*_IP_ADDRESSES, "", " 0.0.0.15"]
    ],
    *["20190131000000000|0.0.0.15"] * 5,
    *[f"{time}|0.0.0.15" for time in ("-", "20190231000000000", "2019")],
    "20190131000000000",
    "",
]
_BOX_LOG_HEADER = "clienttype=a&macline=m1&version=1&"
_BOX_PLAY_RECORD = "com.example.play,{1=qiyi,2=1,3=show,4=100,5=150,6=0}"
BOX_LOG = [
    f"{BOX_RECORD_DELIMITER}com.example.orphan,{{1=20190201000000,2=20190201000001,3=0}}",
    f"{BOX_RECORD_DELIMITER}{_BOX_LOG_HEADER}data={_BOX_PLAY_RECORD}{BOX_RECORD_DELIMITER}tv.example.replaced,{{1=null}}",
    "data_log",
    f"{BOX_RECORD_DELIMITER}clienttype=b&&macline&version=1=2&clienttype=&=x&data={BOX_RECORD_DELIMITER}ok{BOX_RECORD_DELIMITER}deviceProp,{{a=1}}",
    f"{BOX_RECORD_DELIMITER}net.example.app,{{1=20190201100000,2=20190201100130,3=0}}{BOX_RECORD_DELIMITER}debugInfo retry=0",
    f"{BOX_RECORD_DELIMITER}net.example.app,{{1=20190201100000,2=20190201095959,3=0}}",
    f"{BOX_RECORD_DELIMITER}net.example.app,{{1=20190231100000,2=20190301100000,3=0}}",
    "",
    f"tv.example.app,{{1=null,2=,3=,4=,5=20190201100000,20190201100000,7=0}}{BOX_RECORD_DELIMITER}com.no.fields",
    f"{BOX_RECORD_DELIMITER}tv.example.app,{{1=boot,2=3}}{BOX_RECORD_DELIMITER}com.example.cut,{{1=qiyi_hd,2=1,3=3=x,{{4=1",
    "data_logdata_log DATA_LOG",
    f"{BOX_RECORD_DELIMITER}{_BOX_LOG_HEADER}data={_BOX_PLAY_RECORD}data=dropped{BOX_RECORD_DELIMITER}{_BOX_PLAY_RECORD}{BOX_RECORD_DELIMITER}{_BOX_PLAY_RECORD.replace('150', '25')}",
    f"{BOX_RECORD_DELIMITER}{_BOX_PLAY_RECORD.replace('100', '0')}{BOX_RECORD_DELIMITER}{NON_BMP_CHAR * 10}",
    f"{BOX_RECORD_DELIMITER}macline=m2&sent=1&data={_BOX_PLAY_RECORD}{BOX_RECORD_DELIMITER}macline=m2&sent=1&data=",
]
PERSONS = [
    "id name age",
    *["1 Ann 31"] * 5,
    "1 ann 31",
    f"+002 {NON_BMP_CHAR} 031 extra",
    "2 ～ 31",
    "-3  45",
    '4 "Bo" -1',
    "5 Cy 30",
    f"{'9' * 18} Max {'9' * 9}",
    f"{'9' * 19} Long 40",
    f"6 Old {'1' * 10}",
    "7\tTab\t40",
    "8  Gap 40",
    "9 Short",
    "",
]
_PUTS = [
    ("rk0001", "info", "name", "new", 9, "20190130"),
    ("rk0001", "info", "name", "late but old", 1, "20190131"),
    ("rk0001", "info", "age", "30", 1, "20190129"),
    ("rk0001", "info", "age", "null", 2, "20190131"),
    ("rk0001", "10_prefs", "%s", "first", 5, "20190131"),
    ("rk0001", "10_prefs", "%s", "", 5, "20190130"),
    ("RK0001", "1", "name", "other family", 1, "20190201"),
    ("rk002", "info", "age", "007", 1, "20190131"),
    ("rk0020", "2", "level", "1", 1, "20190131"),
    ("rowkey_1", "base_info", "city", NON_BMP_CHAR, 1, "20190130"),
    ("rowkey_19", "", "", "", -1, "20190130"),
    ("rowkey_2", "info", "age", "-1", 1, "20190130"),
]
_TEXTS = [
    None,
    "",
    "\n",
    "a\n\n",
    "a\r\nb\rc\n\rd",
    "a b\x0bc",
    "\n".join(LINES),
    "a ",
    "a ",
]
_VALUES = [None, float("nan"), 2.4999, 2.5, -9.0, 1e300, *[7.0] * 8, 3.0]

_VIDEO_CLICK = next(row for row in CLICKS if row["feed"] == "video")
PLAYS = [
    *[
        (_VIDEO_CLICK["device_id"], _VIDEO_CLICK["newsid"], *times)
        for times in [
            (None, 9000),
            (-1, 9000),
            (4000, None),
            (10**8, 9000),
            (10**8, 9000),
        ]
    ],
    (None, "", 5000, 0),
]

TABLES = {
    "click_log": CLICKS,
    "inview_log": INVIEWS,
    "play_log": PLAYS,
    "content_meta": METADATA,
    "feature_prior": PRIORS,
    "broker_records": BROKER_RECORDS,
    "text_stream": TEXT_STREAM,
    "access_log": make_line_rows(ACCESS_LOG)
    + make_line_rows(ACCESS_LOG[:3], file_id=2),
    "http_log": make_line_rows(HTTP_LOG),
    "ip_ranges": list(enumerate(IP_RANGES)),
    "box_log": [
        *make_line_rows(BOX_LOG)[::-1],
        *[(2, 7 * n - 20, line) for n, line in enumerate(BOX_LOG[4:])],
    ],
    "person_lines": make_line_rows(PERSONS),
    "cell_puts": [(put_seq, *put) for put_seq, put in enumerate(_PUTS)],
    "documents": list(enumerate(_TEXTS)),
    "events": [(1, value) for value in _VALUES],
}
