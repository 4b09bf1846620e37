"""Constant codes, labels and word lists. They appear in query output, so they are not translated."""

POST, LIKE, REPOST, FOLLOW = EVENT_TYPES = ("post", "like", "repost", "follow")
WORD, HASHTAG, DOMAIN = TERM_KINDS = ("word", "hashtag", "domain")

# Maps each event type to the feed collection that holds its records.
COLLECTIONS = {
    POST: "app.bsky.feed.post",
    LIKE: "app.bsky.feed.like",
    REPOST: "app.bsky.feed.repost",
    FOLLOW: "app.bsky.graph.follow",
}

# Codes for non-post events, posts with no language and posts with no embed, and the fallback
# label for language codes missing from the dimension table.
NOT_APPLICABLE = "na"
UNDETERMINED = "und"
PLAIN_TEXT = "txt"
OTHER_LANGUAGE = "Outro"

# Maps a substring of the embed's type name to a content type. The first match wins.
CONTENT_BY_EMBED = {
    "images": "img",
    "video": "vid",
    "external": "link",
    "record": "cit",
}

# Blocklist scopes: the first covers words and hashtags, the second domains and their subdomains.
TERM_SCOPE = "termo"
DOMAIN_SCOPE = "dominio"

# The four six-hour periods of the day, starting at midnight.
DAY_PARTS = ("madrugada", "manha", "tarde", "noite")

# English, Portuguese and Spanish stopwords, excluded from word counts regardless of language.
STOPWORDS = tuple("""
    all and are but can com como das del dos ela ele esta este está foi for from get got have her
    his isso its just las like los mais mas meu minha muito muy más nao not não one our out para
    pero por porque pra que sao sem son são tem that the they this uma una voce você was what when
    who will with you your
    """.split())

# The standard label of each code, by dimension table.
STANDARD_LABELS = {
    "dim_event_type": {
        "follow": "Novo seguidor",
        "like": "Curtida",
        "na": "Não aplicável",
        "post": "Publicação",
        "repost": "Republicação",
    },
    "dim_content_type": {
        "cit": "Citação",
        "img": "Imagem",
        "link": "Link",
        "na": "Não aplicável",
        "txt": "Texto",
        "vid": "Vídeo",
    },
    "dim_language": {
        "ar": "Árabe",
        "ca": "Catalão",
        "cs": "Tcheco",
        "da": "Dinamarquês",
        "de": "Alemão",
        "el": "Grego",
        "en": "Inglês",
        "es": "Espanhol",
        "fa": "Persa",
        "fi": "Finlandês",
        "fr": "Francês",
        "he": "Hebraico",
        "hi": "Hindi",
        "hu": "Húngaro",
        "id": "Indonésio",
        "it": "Italiano",
        "ja": "Japonês",
        "ko": "Coreano",
        "na": "Não aplicável",
        "ne": "Nepalês",
        "nl": "Holandês",
        "no": "Norueguês",
        "outro": "Outro",
        "pl": "Polonês",
        "pt": "Português",
        "ro": "Romeno",
        "ru": "Russo",
        "sv": "Sueco",
        "th": "Tailandês",
        "tr": "Turco",
        "uk": "Ucraniano",
        "und": "Indefinido",
        "vi": "Vietnamita",
        "zh": "Chinês",
    },
}
