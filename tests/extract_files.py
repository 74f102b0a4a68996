"""Write small extracts for tests."""


def write_csv(path, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return str(path)
