"""Synthetic GPX documents and ZIP exports for edge case tests. Many are intentionally malformed."""

from tests.building import at, gpx, numbered, make_short_ride_gpx, trk, trkpt, make_zip

TRACK = trk([trkpt()])
_SENSOR_READING_XML = "<velocity_smooth>5</velocity_smooth>"
EDGE_CASE_EXTENSIONS = [
    f'<d n="29&quot; wheel">{_SENSOR_READING_XML}</d>',
    f"<d n='29\" wheel'>{_SENSOR_READING_XML}</d>",
    f'<d n="a>b">{_SENSOR_READING_XML}</d>',
    f"<d><n><![CDATA[a<br>b]]></n>{_SENSOR_READING_XML}</d>",
    f"<d><n>a&lt;br&gt;b</n>{_SENSOR_READING_XML}</d>",
    f"<extensions>{_SENSOR_READING_XML}</extensions><n>&lt;br&gt;</n>",
    f"<d><!-- </extensions> -->{_SENSOR_READING_XML}</d>",
    f"<d>{_SENSOR_READING_XML}&undeclared;</d>",
    "<d>&lt;velocity_smooth&gt;9&lt;/velocity_smooth&gt;</d>",
    "&lt;d&gt;&lt;velocity_smooth&gt;9&lt;/velocity_smooth&gt;&lt;/d&gt;",
    *(
        f"<d><velocity_smooth>{text}</velocity_smooth></d>"
        for text in (
            "&#53;",
            "5&#13;",
            "&#x31;&#046;5",
            "&#309;",
            "&amp;#53;",
            "<![CDATA[&#53;]]>",
            "5<![CDATA[<]]>",
        )
    ),
    "<d><velocity_smooth>1<!-- -->2</velocity_smooth></d>",
]
_BILLION_LAUGHS_ENTITIES = "".join(
    f"<!ENTITY e{n + 1} '{f'&e{n};' * 10}'>" for n in range(9)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "not xml",
    "<gpx/>",
    '<gpx creator="a > b" />',
    "<gpx2></gpx2>",
    f"<html><gpx>{TRACK}</gpx></html>",
    f"<gpx>{TRACK}</gpx >\n<!-- end --><?done?>",
    f"<!-- <gpx> --><!DOCTYPE gpx><gpx>{TRACK}</gpx>",
    "\ufeff" + gpx(TRACK),
    " " + gpx(TRACK),
    gpx(TRACK) + "trailing",
    gpx(TRACK) + "<other/>",
    gpx(TRACK) + "<gpx></gpx>",
    gpx(TRACK) + "</gpx>",
    gpx(TRACK)[:-4],
    gpx("<metadata>a & b</metadata>", TRACK),
    gpx("<metadata>\uffff</metadata>", TRACK),
    gpx(
        '<wpt lat="x" lon="1"/><rte><rtept lat="1" lon="1"/></rte>', f"<!-- {TRACK} -->"
    ),
    gpx(
        "<trk/>",
        trk([]),
        trk([], [trkpt(), trkpt()], label=" Ski &amp; <![CDATA[<run>]]> "),
        trk([trkpt()], label=""),
    ),
    gpx(
        f"<trk><link><type>text/html</type></link><trkseg>{trkpt(ele=' ', time=' ')}</trkseg></trk>"
    ),
    gpx(trk(['<trkpt lon="1"/>'])),
    gpx(trk(["<trkpt/>"])),
    gpx(trk([trkpt(lat="NaN")])),
    gpx(trk([trkpt(lon="")])),
    gpx(trk([trkpt(lon="9" * 400)])),
    gpx(trk([trkpt(ele="high")])),
    gpx(trk([trkpt(lat=" 4.5e1 ", ele="\n7\n")])),
    gpx(
        trk(
            [
                trkpt(time=f"2024-05-01T10:00:00{suffix}")
                for suffix in ("+02:00Z", "+05:30Z ", "-05:00Z", "+02:00", "", "x")
            ]
        )
    ),
    gpx(trk([trkpt(time="2024-02-30T10:00:00+09:00Z")])),
    gpx(
        trk(
            [
                trkpt(
                    sensor="4</x:velocity_smooth><x:note>a &amp; b &lt; c</x:note><x:velocity_smooth>x"
                )
            ]
        )
    ),
    f'<!DOCTYPE gpx [<!ENTITY kind "Ride"><!ENTITY v "5">]><gpx>{trk([trkpt(sensor="&v;")], label="&kind;")}</gpx>',
    f"<!DOCTYPE gpx [<!ENTITY track '{TRACK}'>]><gpx>&track;&track;</gpx>",
    f'<!DOCTYPE gpx [<!ENTITY file SYSTEM "file:///etc/hostname">]><gpx>{trk([trkpt()], label="&file;&#13;")}</gpx>',
    f"<!DOCTYPE gpx [<!ENTITY e0 'ha'>{_BILLION_LAUGHS_ENTITIES}]><gpx>{trk([trkpt()], label='&e9;')}</gpx>",
    f"<!DOCTYPE gpx [<!ENTITY known 'x'>]><gpx>{trk([trkpt()], label='&unknown;')}</gpx>",
    *(
        gpx(trk([f'<trkpt lat="45" lon="5"><extensions>{markup}</extensions></trkpt>']))
        for markup in EDGE_CASE_EXTENSIONS
    ),
]
EDGE_CASE_PATHS = [
    "A.GPX",
    "x/_draft.gpx",
    "x/.hidden.gpx",
    ".trash/a.gpx",
    "a.gpx.bak",
    "x/a.gpx",
    "y/a.gpx",
]
EDGE_CASE_DOCUMENTS = [
    {"source_path": f"{i}.gpx", "gpx_xml": text}
    for i, text in enumerate(EDGE_CASE_TEXTS)
] + [
    {"source_path": path, "gpx_xml": make_short_ride_gpx()} for path in EDGE_CASE_PATHS
]

# One (upload time in seconds, ZIP bytes) pair per archive.
_ARCHIVE_CONTENTS = [
    (
        9,
        make_zip(
            ("x/a.gpx", make_short_ride_gpx(2)),
            ("y/a.gpx", make_short_ride_gpx(3)),
            ("B.GPX", make_short_ride_gpx()),
            ("notes.txt", ""),
            ("x/", ""),
        ),
    ),
    (
        1,
        make_zip(
            ("a.gpx", make_short_ride_gpx(4)),
            ("b.gpx", make_short_ride_gpx(5)),
            ("tie.gpx", make_short_ride_gpx(2)),
            ("spoilt.gpx", make_short_ride_gpx()),
        ),
    ),
    (
        1,
        make_zip(
            ("tie.gpx", make_short_ride_gpx(3)),
            ("tie.gpx", make_short_ride_gpx(6)),
            ("spoilt.gpx", "<gpx>"),
            ("latin.gpx", b"\xe9"),
        ),
    ),
    (
        2,
        make_zip(
            ("meta/._a.gpx", "x"),
            (".gpx", "x"),
            ("inner.zip", make_zip(("c.gpx", "x"))),
            ("folder.gpx/", ""),
        ),
    ),
    (2, make_zip((".hidden/_é.gpx", make_short_ride_gpx()), ("empty.gpx", ""))),
    (
        10,
        make_zip(("a.gpx", make_short_ride_gpx(9)), ("c.gpx", "intact text")).replace(
            b"intact", b"spoilt"
        ),
    ),
    (
        3,
        make_zip(
            ("d.gpx", make_short_ride_gpx()), ("notes.txt", "intact text")
        ).replace(b"intact", b"spoilt"),
    ),
    (10, make_zip(("a.gpx", make_short_ride_gpx()))[:-30]),
    (3, make_zip()),
    (3, b""),
    (3, None),
]
EDGE_CASE_ARCHIVES = numbered(
    (
        {"archive_path": "export.zip", "uploaded_at": at(seconds), "zip_bytes": content}
        for seconds, content in _ARCHIVE_CONTENTS
    ),
    "archive_id",
)
