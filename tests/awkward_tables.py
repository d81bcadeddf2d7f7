"""Small input tables covering many edge cases. All data is synthetic, including the malformed lines and files."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

MAX_INT64 = 2**63 - 1
DST_GAP_TIMESTAMP = datetime(
    2025, 3, 9, 2, 30
)  # Falls in the daylight saving time gap in America/New_York.


def _make_gaussian_clusters(rng, n: int) -> np.ndarray:
    return (
        rng.normal(size=(n, 8))
        + 3 * rng.integers(0, 2, (n, 1))
        + [0, 0, 0, 0, 0, 0, 0, 1e4]
    ).round(3)


def _make_points(rng) -> list[tuple]:
    features = _make_gaussian_clusters(rng, 600).tolist()
    features += (
        features[:20]
        + [None, [], [1.0] * 7, [1.0] * 9]
        + [[1.0] * 7 + [invalid] for invalid in (None, nan, inf, -inf)]
    )
    weights = [1.5, 0.25, 2.0, 0.0, -1.0, nan, inf, None, 3.0]
    rows = [
        (
            7 * i - 50,
            (1, 1, 1, 2, 3, None)[i % 6],
            (
                None
                if i % 11 == 0
                else DST_GAP_TIMESTAMP
                + timedelta(minutes=397 * (i % 3 and i % 17), microseconds=i % 2)
            ),
            weights[i % len(weights)],
            vector,
        )
        for i, vector in enumerate(features)
    ]
    single_point = [(9000, 4, DST_GAP_TIMESTAMP, 1.0, features[0])]
    identical_points = [(9001 + i, 5, None, 1.0, features[1]) for i in range(4)]
    duplicate_initial_centers = [
        (9010 + i, 6, None, 1.0, features[max(i, 1)]) for i in range(6)
    ]
    return rows + single_point + identical_points + duplicate_initial_centers


def _make_point_lines(rng) -> list[tuple]:
    valid_lines = [
        ",".join(map(str, vector))
        for vector in _make_gaussian_clusters(rng, 300).tolist()
    ]
    first_fields = [
        " 1.5  ",
        '"2"',
        '" 3 "',
        ' "4"',
        ".5",
        "5.",
        "+1e0",
        "-2E-1",
        "1e-999",
        "007",
        '"1""',
        '"',
        ".",
    ]
    first_fields += [
        "",
        " ",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "4.2d",
        "1f",
        "0x1p3",
        "1_0",
        "e5",
    ]
    first_fields += ["\u0663", "\t1", "1\n"]
    edge_cases = [f"{field},0,1,2,0,1,2,10000" for field in first_fields]
    edge_cases += [
        None,
        "",
        "   ",
        "\r",
        " \r",
        valid_lines[0] + "\r",
        valid_lines[0] + "\r\r",
        valid_lines[0] + ",",
        valid_lines[0].replace(",", ";"),
    ]
    edge_cases += [
        '"1,5",0,1,2,0,1,2,10000',
        '"1,5",0,1,2,0,1,10000',
        ",".join(valid_lines) * 2,
        '"' + '""x' * 9000 + '",1',
    ]
    files = {
        "a.csv": ["x0,x1,x2,x3,x4,x5,x6,x7", *valid_lines[:200], *edge_cases],
        "A.csv": valid_lines[190:],
        "a.csv ": ["", "words"],
    }
    return _numbered(files)


def _make_flower_lines() -> list[tuple]:
    species = [
        "plain",
        '"with, comma"',
        '"say ""hi"""',
        'in"side',
        '"open',
        '""',
        " ",
        " padded ",
        "é",
        "e\u0301",
        "",
    ]
    lines = [f"5.1,3.5,1.4,0.2,{name}" for name in species]
    lines += [
        None,
        "",
        "  ",
        "\r",
        ",,,,",
        ",",
        "5.1",
        "5.1, ,1.4",
        '"5.1","3","1e0",.2,"x"\r',
    ]
    lines += ["1,2,3,4,x,", "1,2,3,4,x,y"]
    lines += [
        "sepal_length,sepal_width,petal_length,petal_width,species",
        "nan,2,3,4,x",
        "1,2,3,1e999,x",
        "1;2;3;4;x",
    ]
    return _numbered({"one.data": lines, "two.data": lines[:2]})


def _numbered(files: dict[str, list]) -> list[tuple]:
    lines = [
        (file_name, line_number, text)
        for file_name, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    return [(3 * i, *line) for i, line in enumerate(lines)]


def _make_cluster_starts(rng) -> list[tuple]:
    rows = []
    for k in (2, 3, 5, 9):
        centers = _make_gaussian_clusters(rng, k) + 1e-4
        centers[-1] = centers[3] if k == 9 else centers[-1]
        rows += [
            (k, i, 1 / k, center.tolist(), (9 * np.eye(8) + 2).tolist())
            for i, center in enumerate(centers)
        ]
    return rows


def _make_digit_images(rng) -> list[tuple]:
    """Generate images with frequent distance and vote ties: three intensities on a few pixels, a third left blank."""
    pixels = np.zeros((150, 784), int)
    pixels[:, [0, 100, 400, 783]] = rng.choice([0, 128, 255], (150, 4))
    pixels[::3] = 0
    images = pixels.tolist() + [None, [], [0] * 783, [0] * 785, [None] + [0] * 783]
    labels = ["0", "1", "2", "7", "7 ", "", None]
    rows = [
        (5 * i - 9, (1, 1, 2, None)[i % 4], image, labels[rng.integers(7)])
        for i, image in enumerate(images)
    ]
    return [*rows, (2000, 3, images[1], "only in the test set")]


def _make_flowers(rng) -> list[tuple]:
    species = ["a", "b", "é", "e\u0301"]
    rows = [
        (
            3 * i,
            *(rng.normal(size=4) * 0.3 + i % 4 * np.array([1, 0.5, 1, 0.2]))
            .round(1)
            .tolist(),
            species[i % 4],
        )
        for i in range(240)
    ]
    rows += [
        (3 * i + 1, 1.0, 0.5, 1.0, 0.2, species[1 + (i % 5 == 0)])
        for i in range(0, 240, 2)
    ]
    rows += [
        (-5, 9.0, 9.0, 9.0, 9.0, "alone"),
        (5000, 1e6, -1e6, 0.0, -0.0, "A"),
        (5001, 1.0, 1.0, 1.0, 1.0, None),
    ]
    rows += [
        (6000 + i, invalid, 1.0, 1.0, 1.0, "a ")
        for i, invalid in enumerate((None, nan, inf, -inf))
    ]
    return rows + rows[:10] + rows[-4:] + [rows[200]] * 150


def _make_sheet_rows() -> list[tuple]:
    return [
        (-4, "s3", 1, 2, 1, 10, 60, 5, 9),
        (0, "s2", MAX_INT64, 1, 0, 20, 50, 9, 5),
        (3, None, None, 3, -2, None, None, 7, 7),
        (4, "S3", -MAX_INT64, -5, None, 40, 51, 8, 2),
        (8, "s4", 5, 5, 10, 50, 20, None, 3),
        (9, "s2", 6, None, MAX_INT64, 30, 99, 1, MAX_INT64),
        (15, " s3", 7, 8, 2, 30, -1, 3, None),
        (16, "s3", 2**40, 2**40, 3, 60, 70, 2, 0),
        (20, "s4", 0, 0, 4, 0, 0, 4, -3),
        (21, "s" * 5000, 1, 1, 5, 30, 55, 6, 1),
        (22, "s9", 2, 2, 6, 30, 1, 1, 2),
        (23, "s1", 3, 3, 7, 30, 1, 2, 1),
    ]


def _make_number_lists() -> list[tuple]:
    full_range = list(range(35))
    lists = [
        None,
        [],
        [None],
        [25, 26, None, 26, 0, -4],
        [MAX_INT64, -MAX_INT64],
        full_range,
        full_range,
        [None, *full_range[1:]],
        full_range[1:],
    ]
    return list(enumerate([*lists, list(range(12_000))]))


def _make_label_lines() -> list[tuple]:
    initial_lines = [
        "\ufeffIC,Label\r",
        "1,0\r",
        "002, 3 ",
        "3,1",
        "3,1",
        "4,-1",
        "5,1",
        "7,0",
        "8,1",
    ]
    deliveries = [
        ("Patient_1_Labels.csv", 0, initial_lines),
        (
            "Patient_1_Labels.csv",
            2,
            [
                " Label , IC ",
                "2,2",
                "word,1",
                ",3",
                "1,",
                "1,1.0",
                "1,+40",
                "",
                None,
                "0,-2",
            ],
        ),
        (
            "Patient_1_Labels.csv",
            1,
            [
                "IC,Label",
                "4,1",
                "1,0,surplus",
                "9",
                f"{MAX_INT64 + 1},1",
                f"6,{MAX_INT64 + 1}",
            ],
        ),
        (
            "Patient_2_Labels.csv",
            0,
            [
                "IC,Note,Label,Score,",
                '1,"a, ""b""",1,.5,',
                "2,,0,1e3,",
                "3,x,0,7,",
                "3,y,2,,",
            ],
        ),
        ("Patient_5_Labels.csv", 0, ['"IC","Label"', "1,0", "2,2"]),
        ("Patient_05_Labels.csv", 0, ["IC,Label", "1,1"]),
        ("Patient_6_Labels.csv", 0, ["ic,label", "1,1"]),
        ("Patient_7_Labels.csv", 0, ["IC,Label,IC", "1,1,1"]),
        ("Patient_8_Labels.csv", 0, [None, "IC,Label", "1,1"]),
        ("Patient_10_Labels.csv", 0, ["IC,Label"]),
        ("Patient_2_Labels.csv.bak", 0, ["IC,Label", "4,1"]),
    ]
    lines = [
        (
            file_name,
            DST_GAP_TIMESTAMP + timedelta(microseconds=delay),
            line_number,
            text,
        )
        for file_name, delay, texts in deliveries
        for line_number, text in enumerate(texts, 1)
    ]
    return [(i, *line) for i, line in enumerate(lines)]


def _make_net_weights(rng) -> list[tuple]:
    shapes = [
        (3, 3, 3, 4),
        (3, 3, 4, 5),
        (3, 3, 5, 6),
        (3, 3, 6, 7),
        (3, 3, 7, 8),
        (16, 9),
        (9, 6),
        (6, 1),
    ]
    kernels = [
        rng.normal(0, 0.6 / np.sqrt(np.prod(shape[:-1])), np.prod(shape))
        for shape in shapes
    ]
    return [
        (i, list(shape), kernel.tolist(), rng.normal(0.05, 0.05, shape[-1]).tolist())
        for i, (shape, kernel) in enumerate(zip(shapes, kernels, strict=True), 1)
    ]
