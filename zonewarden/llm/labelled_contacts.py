"""Made-up notes with labelled personal data, from which the personal-data model learns.

``<email>``, ``<ip>``, ``<card>`` and ``<phone>`` mark personal data.  ``#`` stands for a digit and ``*`` for a few
made-up words; ``~`` stands for one short number throughout a note, ``=`` for its digits alone and ``^`` for one
long number, so that repeats can be learnt.
"""

from __future__ import annotations

import random
import re

#: Words that announce each kind in English, German, French and Spanish.
CUES = {
    "email": "email e-mail mail mailto write correo courriel mel escriba schreiben".split(),
    "ip": "ip ips ip-adresse address host hosts server servers gateway ping dns router".split(),
    "card": "card cards visa mastercard amex credit karte kreditkarte carte bancaire tarjeta".split(),
    "phone": "tel telephone telefon téléphone teléfono phone mobile mobil móvil portable cell call calls fax rufen anrufen ruf appelez appeler "
             "llame llamar whatsapp sms".split(),
}

NOTES = [
    "* Tel. <phone>0## #######</phone> *", "* telephone: <phone>(0##) ### ####</phone> *", "* call me on <phone>0##-###-####</phone> *",
    "* Telefon <phone>0## / ### ## ##</phone>, *", "* mobile <phone>07### ######</phone> * fax <phone>0### ######</phone>", "* phone <phone>~</phone>. * <phone>~</phone> *",
    "* tel <phone>~</phone> * <phone>=</phone> * <phone>~</phone>", "* téléphone : <phone>0# ## ## ## ##</phone> *", "* appelez le <phone>0# ## ## ## ##</phone> *",
    "* llame al <phone>### ## ## ##</phone> *", "* teléfono <phone>9## ### ###</phone>. *", "* <phone>=</phone> * phone <phone>~</phone> * mobile <phone>0### ######</phone>",
    "* <phone>+## ### #######</phone> *", "* <phone>+# (###) ###-####</phone> *", "* phone <phone>###.###.####</phone> *", "* Rufen Sie <phone>0### ######</phone> an *",
    "* <phone>~</phone> * call <phone>~</phone>! *", "* Fax: <phone>0##/#######</phone> *",
    "* phone is <phone>~</phone> * * <phone>~</phone> *", "* * <phone>~</phone> * <phone>=</phone> * tel <phone>~</phone>", "* call <phone>~</phone> * * * <phone>=</phone> *",
    "* mobile <phone>~</phone> * * <phone>=</phone> * * <phone>=</phone> *", "* <phone>~</phone> * * <phone>~</phone> * * fax <phone>~</phone> *",
    "* e-mail <email>post@größe.example</email> *", "* mail <email>anna@localhost</email> *", "* <email>jörg.m@mail#.example.com</email> *",
    "* write to <email>j.doe##@example</email> *", "* <email>sales##@shop.example.org</email> *", "* correo <email>niño@casa.example</email>, *",
    "* courriel : <email>rené#@poste.example</email> *", "* <email>kim@intranet</email> * mail <email>kim@intranet</email> *",
    "* IP <ip>1#.#.1##.#</ip> *", "* server <ip>10-1-#-1##</ip> *", "* host <ip>19#.16#.#.1##</ip> * host <ip>10-##-#-##</ip>", "* IP-Adresse <ip>1##_1#_#_##</ip> *",
    "* address ip <ip>fe80::#a#:##ff:fe##:#</ip> *", "* ip <ip>2001:db8::##:#</ip> * server <ip>2001:db8::#</ip> *", "* <ip>1##.##.#.1#</ip> *",
    "* card <card>#### #### #### ####</card> *", "* Visa <card>####-####-####-####</card> *", "* credit card number <card>################</card> *",
    "* Kreditkarte <card>################</card> *", "* carte bancaire <card>#### #### #### ####</card> *", "* tarjeta <card>####.####.####.####</card> *",
    "* card <card>^</card> * * <card>^</card> *", "* <card>^</card> * * visa <card>^</card> * * <card>^</card>", "* Kreditkarte <card>^</card> * * <card>^</card> *",
    "* card: <card>####/####/####/####</card> *", "* Mastercard <card>################</card>, *",
    # Numbers and signs that are nobody's.
    "* ################ *", "* ^ * ^ *", "* ^ * * ^ * ^", "* ~ * * ~ * = *", "* order ~ * ~ * ~", "* ################ * ################ *", "* order ######## * ########", "* 20##-0#-1# * 1#:## *", "* 1#.0#.20## *", "* in 19## * 20##. *",
    "* $ ##.## * ### EUR *", "* #,###,### * ##% *", "* version #.#.# * v#.##", "* #. * ##. * ###. *", "* chapter # * page ### *", "* ISBN 978-#-##-######-# *",
    "* token = \"#a##bc####d##e###f##a##\" *", "* key #f##########a###b####c##### *", "* ticket #####-## * ticket #####-##", "* ### ### * ### *", "* @anna## * @shop *",
    "* ##x## * #### m *", "* ~ * ~ *", "* invoice ~ * = *", "* id ########## * ########## *", "* ####-####-####-#### *", "* # ## ### #### *", "* 1#:##:## 20##/##/## *",
    "* (#) * (##) * [##] *", "* a@ * @ * b @ c *", "* total #### #### *", "* ## ### ## *", "* http://example.org/####/##?id=### *", "* ###################### *",
]
_TAGS = re.compile(r"<(/?)(\w+)>")


def filled(note: str, rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """The text of a note with its placeholders filled, and what it marks as (kind, start, end)."""
    word = lambda: "".join(rng.choice("aeiounrstlmdkg") for _ in range(rng.randrange(2, 10)))
    digits = lambda pattern: re.sub("#", lambda _: rng.choice("0123456789"), pattern)
    own = digits(rng.choice(["###-####", "0#####-###", "### ####"])).replace(" ", "-")
    if "~" in note or "^" in note:
        note = note.replace("=", own.replace("-", "")).replace("~", own).replace("^", digits("#" * 16))
    note = digits(note)
    note = re.sub(r"\*", lambda _: " ".join(word() for _ in range(rng.randrange(1, 5))), note)
    text, marked, done = "", [], 0
    for tag in _TAGS.finditer(note):
        text += note[done:tag.start()]
        done = tag.end()
        if tag[1]:
            marked[-1] = (*marked[-1], len(text))
        else:
            marked.append((tag[2], len(text)))
    return text + note[done:], marked
