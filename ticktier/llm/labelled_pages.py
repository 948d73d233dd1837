"""Labelled web pages to train on, put together from the parts that sites use.

Each page is drawn from a seed: an article in one of the usual containers, with
menus, notices, adverts, forms, side columns and reader comments around it and
sometimes inside it.  Which blocks belong to the article is known by construction.
"""

from __future__ import annotations

import random

ARTICLE = """<article>|<main>|<main><article>|<div class="content">|<div id="main-content">|<div class="post-body">
<div class="entry-content">|<section class="article">|<div class="story">|<div itemprop="articleBody">|<div role="main">
<div class="text">|<div>|""".replace("\n", "|").split("|")

AROUND = """<nav>|<nav class="menu">|<ul class="nav">|<div class="menu">|<div id="navigation">|<div class="breadcrumbs">
<header>|<div class="header">|<div id="top-bar">|<div class="banner">|<footer>|<div class="footer">|<div id="bottom">
<aside>|<div class="sidebar">|<div class="widget">|<div class="related">|<div class="recommended">|<div class="popular">
<div class="cookie-notice">|<div id="cookie-banner">|<div class="consent">|<div class="notice">|<div role="alert">
<div class="ad">|<div class="ads">|<div class="advert">|<div class="advertisement">|<div class="sponsored">|<div class="promo">
<form>|<form class="search">|<div class="newsletter">|<div class="subscribe">|<div class="login">|<dialog>|<div class="popup">|<div class="modal">
<section class="comments">|<div id="comments">|<div class="comment">|<ol class="comment-list">|<div class="disqus">|<div class="replies">
<div class="share">|<div class="social">|<div class="tags">|<div class="pagination">|<div class="legal">|<div class="copyright">""".replace("\n", "|").split("|")


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _close(start: str) -> str:
    return "".join(f"</{tag.split()[0]}>" for tag in reversed(start.strip("<>").split("><")) if tag)


def labelled_page(seed: int) -> tuple[str, list[int]]:
    """A page and, for each of its blocks in order, 1 if it belongs to the article."""
    rng = random.Random(seed)
    labels: list[int] = []

    def around() -> str:
        start, parts = rng.choice(AROUND), []
        for _ in range(rng.randint(1, 5)):
            labels.append(0)
            text = _words(rng, 1, 30 if rng.random() < 0.4 else 5)
            text = rng.choice([text, f'<a href="/x">{text}</a>', f"&copy; {text}.", f"{text}."])
            parts.append(rng.choice(["<p>{}</p>", "<li>{}</li>", "<div>{}</div>", "<h3>{}</h3>"]).format(text))
        return start + "".join(parts) + _close(start)

    def article() -> str:
        start, parts = rng.choice(ARTICLE), []
        for i in range(rng.randint(1, 12)):
            if i and rng.random() < 0.12:
                parts.append(around())
            labels.append(1)
            kind = "h1" if not i and rng.random() < 0.7 else rng.choices(["p", "h2", "li", "blockquote", "td"], [12, 2, 2, 1, 1])[0]
            text = _words(rng, 1, 12) if kind != "p" else _words(rng, 1, 80) + "."
            parts.append(f"<{kind}>{text}</{kind}>")
        return start + "".join(parts) + _close(start)

    before = [around() for _ in range(rng.randint(0, 4))]
    page = "".join([*before, article(), *(around() for _ in range(rng.randint(0, 4)))])
    return f"<!DOCTYPE html><html><head><title>{_words(rng, 1, 5)}</title></head><body>{page}</body></html>", labels
