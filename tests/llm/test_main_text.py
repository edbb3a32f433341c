"""Main text of made-up pages whose articles lie in forms, or have comments and links."""

from classpulse.llm.html_text import main_text

LONG = ("A paragraph of running text that goes on for quite a while, as they do. " * 4).strip()
ARTICLE = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
TEXT = f"Title\n{LONG}\n{LONG}"


def test_page_in_a_form():
    login = "<form><label>Your name</label><input name=x><button>Send</button></form>"
    assert main_text(f"<form id=aspnet><nav>Home</nav><div>{ARTICLE}</div></form>") == TEXT
    assert main_text(f"<form><article>{ARTICLE}</article></form>") == TEXT
    assert main_text(f"<article>{ARTICLE}{login}</article>") == TEXT
    assert main_text(f"<div>{login}{ARTICLE}</div>") == TEXT


def test_reader_comments_are_no_part_of_the_article():
    comments = f'<section class="comments"><h3>2 comments</h3><div class="comment"><p>{LONG}</p></div></section>'
    assert main_text(f"<article>{ARTICLE}{comments}</article>") == TEXT
    assert main_text(f"<main><article>{ARTICLE}</article>{comments}</main>") == TEXT
    assert main_text(f"<div>{ARTICLE}{comments}</div>") == TEXT
    assert main_text(f'<div class="no-comments"><article>{ARTICLE}</article></div>') == TEXT


def test_paragraph_that_is_a_link_stays():
    assert main_text(f'<div>{ARTICLE}<p><a href="/x">The whole report is here</a></p></div>') == f"{TEXT}\nThe whole report is here"
