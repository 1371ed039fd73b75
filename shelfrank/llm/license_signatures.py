"""License detection signatures, in priority order.

Each line has a label, keywords and a regex. The regex is evaluated only on texts that contain one of the
keywords as a whole word. Patterns match lowercase words with punctuation removed, so "CC BY-SA 4.0" becomes
"cc by sa 4 0". ``_`` matches any single word, and ``V`` an optional "version" or "v" before a number.
Labels use SPDX identifiers where available.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_MACHINE_READABLE_TAGS = """
mit-0               spdx    spdx license identifier mit 0
mit                 spdx    spdx license identifier mit
apache-2.0          spdx    spdx license identifier apache 2 0
gpl-2.0-or-later    spdx    spdx license identifier gpl 2 0 or later
gpl-2.0             spdx    spdx license identifier gpl 2 0( only)?
gpl-3.0-or-later    spdx    spdx license identifier gpl 3 0 or later
gpl-3.0             spdx    spdx license identifier gpl 3 0( only)?
lgpl-2.1-or-later   spdx    spdx license identifier lgpl 2 1 or later
lgpl-2.1            spdx    spdx license identifier lgpl 2 1( only)?
lgpl-3.0-or-later   spdx    spdx license identifier lgpl 3 0 or later
lgpl-3.0            spdx    spdx license identifier lgpl 3 0( only)?
agpl-3.0-or-later   spdx    spdx license identifier agpl 3 0 or later
agpl-3.0            spdx    spdx license identifier agpl 3 0( only)?
bsd-2-clause        spdx    spdx license identifier bsd 2 clause
bsd-3-clause        spdx    spdx license identifier bsd 3 clause
0bsd                spdx    spdx license identifier 0bsd
isc                 spdx    spdx license identifier isc
mpl-2.0             spdx    spdx license identifier mpl 2 0
epl-2.0             spdx    spdx license identifier epl 2 0
bsl-1.0             spdx    spdx license identifier bsl 1 0
zlib                spdx    spdx license identifier zlib
unlicense           spdx    spdx license identifier unlicense
cc0-1.0             spdx    spdx license identifier cc0 1 0
postgresql          spdx    spdx license identifier postgresql
ncsa                spdx    spdx license identifier ncsa
x11                 spdx    spdx license identifier x11
curl                spdx    spdx license identifier curl
"""

_LICENSE_WORDING = """
mit               hereby         permission is hereby granted free of charge to any person obtaining a copy
mit               substantial    shall be included in all copies or substantial portions of the software
bsl-1.0           hereby         hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1           font           neither the font software nor any of its individual components
json              evil           the software shall be used for good not evil
ncsa              restriction    to deal with the software without restriction
isc               fee            distribute this software for any purpose with or without fee is hereby granted
hpnd              fee            its documentation for any purpose and without fee is hereby granted
postgresql        fee            for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause      mentioning     all advertising materials mentioning features or use of this software
bsd-3-clause      endorse        may (not )?be used to endorse or promote products derived from this software
bsd               redistribution redistribution and use in source and binary forms with or without modification
bsd               redistributions redistributions of source code must retain the above copyright notice
zlib              misrepresented the origin of this software must not be misrepresented
zlib              plainly        altered source versions must be plainly marked as such
unlicense         unencumbered   this is free and unencumbered software released into the public domain
apache-2.0        compliance     you may not use this file except in compliance with the license
apache-2.0        asf            licensed to the apache software foundation asf under one or more
apache-1.1        apache         includes software developed by the apache software foundation
openssl           openssl        includes software developed by the openssl project
php-3.01          php            this product includes php software freely available from
mpl-2.0           mozilla        this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0           mpl            if a copy of the mpl was not distributed with this file
epl-2.0           eclipse        made available under the terms of the eclipse public license V2 0
epl-1.0           eclipse        made available under the terms of the eclipse public license V1 0
agpl-3.0-or-later affero         affero general public license as published by the free software foundation either V3
lgpl-3.0-or-later lesser         lesser general public license as published by the free software foundation either V3
lgpl-2.1-or-later lesser         lesser general public license as published by the free software foundation either V2 1
lgpl-2.0-or-later foundation     library general public license as published by the free software foundation either V2
gpl-3.0-or-later  foundation     general public license as published by the free software foundation either V3
gpl-2.0-or-later  foundation     general public license as published by the free software foundation either V2
gpl-3.0           foundation     gnu general public license as published by the free software foundation V3
gpl-2.0           foundation     gnu general public license as published by the free software foundation V2
gfdl              invariant      with no invariant sections (with )?no front cover texts
fsfap             royalty        are permitted in any medium without royalty provided the copyright notice
artistic-1.0-perl perl           under the same terms as (the )?perl (5 )?(programming language system )?itself
ruby              ruby           under the same (terms|license) as ruby( itself)?
beerware          stuff          and you think this stuff is worth it you can buy me a beer
blessing          blessing       in place of a legal notice here is a blessing
cc0-1.0           waived         (has|have) waived all copyright and related or neighbou?ring rights
cc-pdm-1.0        restrictions   is free of known copyright restrictions
ms-pl             governs        this license governs use of the accompanying software
cc-by             unrestricted   permits unrestricted use distribution and reproduction in any medium provided
cc-by-nc          reproduction   permits (unrestricted )?non ?commercial use distribution and reproduction in any medium
"""

_LICENSE_URLS = """
cc-by-nc-nd-4.0     creativecommons creativecommons org licenses by nc nd 4 0
cc-by-nc-sa-4.0     creativecommons creativecommons org licenses by nc sa 4 0
cc-by-nc-4.0        creativecommons creativecommons org licenses by nc 4 0
cc-by-nd-4.0        creativecommons creativecommons org licenses by nd 4 0
cc-by-sa-4.0        creativecommons creativecommons org licenses by sa 4 0
cc-by-4.0           creativecommons creativecommons org licenses by 4 0
cc-by-sa-3.0        creativecommons creativecommons org licenses by sa 3 0
cc-by-3.0           creativecommons creativecommons org licenses by 3 0
cc-by-nc-nd         creativecommons creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
cc-by-nc            creativecommons creativecommons org licenses by nc
cc-by-nd            creativecommons creativecommons org licenses by nd
cc-by-sa            creativecommons creativecommons org licenses by sa
cc-by               creativecommons creativecommons org licenses by
cc0-1.0             creativecommons creativecommons org publicdomain zero
cc-pdm-1.0          creativecommons creativecommons org publicdomain mark
apache-2.0          apache          apache org licenses license 2 0
agpl-3.0            agpl            gnu org licenses agpl( 3 0)?
lgpl-3.0            lgpl            gnu org licenses lgpl 3 0
lgpl-2.1            lgpl            gnu org licenses (old licenses )?lgpl 2 1
gpl-3.0             gpl             gnu org licenses gpl 3 0
gpl-2.0             gpl             gnu org licenses (old licenses )?gpl 2 0
gfdl                fdl             gnu org (licenses|copyleft) fdl
mit                 opensource      opensource org licenses? mit
isc                 opensource      opensource org licenses? isc
bsd-2-clause        opensource      opensource org licenses? bsd 2 clause
bsd-3-clause        opensource      opensource org licenses? bsd 3 clause
mpl-2.0             mpl             mozilla org (en us )?mpl 2 0
epl-2.0             epl             eclipse org legal epl (2 0|v20)
epl-1.0             epl             eclipse org legal epl v10
bsl-1.0             boost           boost org license 1 0
unlicense           unlicense       unlicense org
ofl-1.1             ofl             scripts sil org ofl
odbl-1.0            opendatacommons opendatacommons org licenses odbl
odc-by-1.0          opendatacommons opendatacommons org licenses by
pddl-1.0            opendatacommons opendatacommons org licenses pddl
"""

_NAMES_WITH_VERSION = """
apache-2.0          apache          apache (software )?licen[sc]e V2( 0)?
apache-2.0          apache          (licen[sc]ed?|under( the)?) apache V2( 0)?|apache V2( 0)? licen[sc]ed?
apache-1.1          apache          apache (software )?licen[sc]e V1 1
agpl-3.0            affero          (gnu )?affero (general public licen[sc]e|gpl) (agpl )?V3( 0)?
agpl-3.0            agpl,agplv3     agpl V3( 0)?|agplv3
lgpl-3.0            lesser          (gnu )?lesser (general public licen[sc]e|gpl) (lgpl )?V3( 0)?
lgpl-2.1            lesser          (gnu )?lesser (general public licen[sc]e|gpl) (lgpl )?V2 1
lgpl-2.0            gnu             gnu library general public licen[sc]e V2( 0)?
lgpl-3.0            lgpl,lgplv3     lgpl V3( 0)?|lgplv3
lgpl-2.1            lgpl,lgplv2     lgpl V2 1|lgplv2 1
gpl-3.0-or-later    license,licence (gnu )?general public licen[sc]e V3( 0)? or (any )?later
gpl-2.0-or-later    license,licence (gnu )?general public licen[sc]e V2( 0)? or (any )?later
gpl-3.0             license,licence (gnu )?general public licen[sc]e (gpl )?V3( 0)?
gpl-2.0             license,licence (gnu )?general public licen[sc]e (gpl )?V2( 0)?
gpl-3.0             gnu             version 3 of the gnu general public licen[sc]e
gpl-2.0             gnu             version 2 of the gnu general public licen[sc]e
gpl-3.0-or-later    gpl,gplv3       (gpl V3( 0)?|gplv3) or (any )?later
gpl-2.0-or-later    gpl,gplv2       (gpl V2( 0)?|gplv2) or (any )?later
gpl-3.0             gpl,gplv3,gpl3  gpl V3( 0)?|gplv?3
gpl-2.0             gpl,gplv2,gpl2  gpl V2( 0)?|gplv?2
gfdl-1.3            gnu,gfdl        (gnu free documentation licen[sc]e|gfdl) V1 3
gfdl-1.2            gnu,gfdl        (gnu free documentation licen[sc]e|gfdl) V1 2
mpl-2.0             mozilla,mpl     (mozilla public licen[sc]e|mpl) V2( 0)?
mpl-1.1             mozilla,mpl     (mozilla public licen[sc]e|mpl) V1 1
epl-2.0             eclipse,epl     (eclipse public licen[sc]e|epl) V2 0
epl-1.0             eclipse,epl     (eclipse public licen[sc]e|epl) V1 0
cddl-1.1            license,cddl    (common development and distribution license|cddl) V1 1
cddl-1.0            license,cddl    (common development and distribution license|cddl) V1 0
eupl-1.2            licence,eupl    (european union public licence|eupl) V1 2
eupl-1.1            licence,eupl    (european union public licence|eupl) V1 1
artistic-2.0        artistic        artistic licen[sc]e V2( 0)?
afl-3.0             academic        academic free licen[sc]e (afl )?V3( 0)?
osl-3.0             license         open software license (osl )?V3( 0)?
ecl-2.0             license         educational community license V2( 0)?
lppl-1.3            latex,lppl      (latex project public licen[sc]e|lppl) V1 3c?
cecill-2.1          cecill          cecill (licen[sc]e )?V2 1
mulanpsl-2.0        mulan           mulan (psl|permissive software licen[sc]e) V2
zpl-2.1             zope            zope public licen[sc]e (zpl )?V2 1
ogl-uk-3.0          licence         open government licence V3( 0)?
dl-de-by-2.0        datenlizenz     datenlizenz deutschland namensnennung V2 0
dl-de-zero-2.0      datenlizenz     datenlizenz deutschland zero V2 0
etalab-2.0          ouverte         licence ouverte (open licence )?(etalab )?V2 0
bsd-4-clause        bsd             (bsd (4|four) clause|(4|four) clause bsd)( licen[sc]e)?|original bsd licen[sc]e
bsd-3-clause        bsd             (bsd (3|three) clause|(3|three) clause bsd)( licen[sc]e)?
bsd-3-clause        bsd             (new|modified|revised) bsd licen[sc]e
bsd-2-clause        bsd             (bsd (2|two) clause|(2|two) clause bsd)( licen[sc]e)?
bsd-2-clause        bsd,freebsd     (simplified bsd|freebsd) licen[sc]e
0bsd                bsd,0bsd        (bsd zero clause|zero clause bsd|0bsd)( licen[sc]e)?
mit-0               attribution     mit no attribution( licen[sc]e)?
cc-by-nc-nd-4.0     cc              cc by nc nd V4 0
cc-by-nc-sa-4.0     cc              cc by nc sa V4 0
cc-by-nc-4.0        cc              cc by nc V4 0
cc-by-nd-4.0        cc              cc by nd V4 0
cc-by-sa-4.0        cc              cc by sa V4 0
cc-by-4.0           cc              cc by V4 0
cc-by-nc-nd-3.0     cc              cc by nc nd V3 0
cc-by-nc-sa-3.0     cc              cc by nc sa V3 0
cc-by-nc-3.0        cc              cc by nc V3 0
cc-by-nd-3.0        cc              cc by nd V3 0
cc-by-sa-3.0        cc              cc by sa V3 0
cc-by-3.0           cc              cc by V3 0
cc-by-sa-2.5        cc              cc by sa V2 5
cc-by-2.5           cc              cc by V2 5
cc-by-sa-2.0        cc              cc by sa V2 0
cc-by-2.0           cc              cc by V2 0
cc-by-nc-nd-4.0     attribution     attribution non ?commercial no ?deriv(ative)?s V4 0
cc-by-nc-sa-4.0     attribution     attribution non ?commercial share ?alike V4 0
cc-by-nc-4.0        attribution     attribution non ?commercial V4 0
cc-by-nd-4.0        attribution     attribution no ?deriv(ative)?s V4 0
cc-by-sa-4.0        attribution     attribution share ?alike (licen[sc]e )?V4 0
cc-by-4.0           attribution     commons attribution (licen[sc]e )?V4 0|attribution 4 0 international
cc-by-nc-nd-3.0     attribution     attribution non ?commercial no ?deriv(ative)?s V3 0
cc-by-nc-sa-3.0     attribution     attribution non ?commercial share ?alike V3 0
cc-by-nc-3.0        attribution     attribution non ?commercial V3 0
cc-by-nd-3.0        attribution     attribution no ?deriv(ative)?s V3 0
cc-by-sa-3.0        attribution     attribution share ?alike (licen[sc]e )?V3 0
cc-by-3.0           attribution     commons attribution (licen[sc]e )?V3 0|attribution 3 0 unported
cc0-1.0             cc0,commons     cc0( V1 0)?|creative commons zero
"""

_RIGHTS_RESERVED_NOTICES = """
all-rights-reserved reserved        all rights (are )?reserved
all-rights-reserved vorbehalten     alle rechte (sind )?vorbehalten
all-rights-reserved réservés        tous (les )?droits (sont )?réservés
all-rights-reserved reservados      todos los derechos (están )?reservados|reservados todos los derechos
all-rights-reserved reservados      todos os direitos (são )?reservados
all-rights-reserved riservati       tutti i diritti (sono )?riservati
all-rights-reserved voorbehouden    alle rechten voorbehouden
proprietary         proprietary     proprietary and confidential|confidential and proprietary
proprietary         prohibited      unauthori[sz]ed (use|distribution) (_ ){0,8}is (strictly )?prohibited
proprietary         prohibited      unauthori[sz]ed (copying|reproduction) (_ ){0,8}is (strictly )?prohibited
proprietary         reproduced      no part of this _ may be reproduced
proprietary         rewritten       may not be published broadcast rewritten or redistributed
proprietary         nachdruck       nachdruck (auch auszugsweise )?(verboten|nur mit (_ )?genehmigung)
proprietary         interdite       reproduction (_ ){0,4}interdite
proprietary         prohibida       prohibida (su|la) reproducción
eula                license,licence end user licen[sc]e agreement
non-commercial      commercial,noncommercial for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial      commercial      not for commercial use|commercial use is (not permitted|prohibited)
research-only       research        for (academic )?research (use|purposes) only
no-mining           mining          rights (_ ){0,6}text and data mining (_ ){0,8}reserved
no-mining           train           (may|must|shall) not be used to train (_ ){0,3}(ai|models?)
"""

_NAMES = """
mit                 license         mit license
apache              apache          apache license
agpl                affero          (gnu )?affero (general public licen[sc]e|gpl)
lgpl                license,licence (gnu )?(lesser|library) general public licen[sc]e
gpl                 license         general public license
gpl                 licence         general public licence
gpl                 gnu             gnu (gpl|public licen[sc]e)|licence publique générale gnu
gpl                 gnu             licencia pública general (de )?gnu
gpl                 gpl             under (the )?gpl|gpl licen[sc]ed?
agpl                agpl            agpl
lgpl                lgpl            lgpl
gfdl                gnu,gfdl        gnu free documentation licen[sc]e|gfdl
mit                 licence,licensed,lizenz mit (licence|licensed)|unter der mit lizenz|sous licence mit
mit                 licencia        licencia mit
mit                 licensed,released (licensed|released) under (the )?mit
mit                 expat           expat licen[sc]e
apache              apache          apache (software licen[sc]e|licence|lizenz)|licenc(e|ia) apache
bsd                 bsd             bsd (style )?licen[sc]ed?
isc                 isc             isc licen[sc]ed?
x11                 x11             x11 licen[sc]e
zlib                zlib            zlib (libpng )?licen[sc]e
mpl                 mozilla         mozilla public licen[sc]e
epl                 eclipse         eclipse public licen[sc]e
cpl-1.0             license         common public license
cddl                license         common development and distribution license
eupl                licence,eupl    european union public licence|eupl
bsl-1.0             boost           boost software licen[sc]e
busl-1.1            license         business source license
sspl-1.0            license         server side public license
elastic-2.0         elastic         elastic licen[sc]e
ms-pl               microsoft       microsoft public licen[sc]e
ms-rl               microsoft       microsoft reciprocal licen[sc]e
apsl                apple           apple public source licen[sc]e
psf-2.0             python          python software foundation licen[sc]e
php                 php             php licen[sc]e
postgresql          postgresql      postgresql licen[sc]e
openssl             openssl         openssl licen[sc]e
ncsa                ncsa            ncsa open source licen[sc]e
upl-1.0             permissive      universal permissive licen[sc]e
blueoak-1.0.0       oak             blue oak model licen[sc]e
w3c                 w3c             w3c software (and document )?(notice and )?licen[sc]e
unicode             unicode         unicode (inc )?licen[sc]e
cecill              cecill          cecill
lppl                latex           latex project public licen[sc]e
ofl-1.1             font            open font licen[sc]e
unlicense           unlicense       the unlicense
wtfpl               wtfpl           wtfpl
polyform-noncommercial polyform     polyform non ?commercial
commons-clause      commons         commons clause
openrail            openrail,license openrail|responsible ai license
odbl-1.0            odbl,license    odbl|open database license
odc-by-1.0          commons         open data commons attribution
pddl-1.0            dedication      public domain dedication and licen[sc]e
cdla                cdla,license    cdla (permissive|sharing)|community data license agreement
ogl-uk              licence         open government licence
lal                 libre,license   licence art libre|free art license
cc-by-nc-nd         cc,attribution  cc by nc nd|attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa         cc,attribution  cc by nc sa|attribution non ?commercial share ?alike
cc-by-nc            cc,attribution  cc by nc|attribution non ?commercial
cc-by-nd            cc,attribution  cc by nd|attribution no ?deriv(ative)?s
cc-by-sa            cc,attribution  cc by sa|attribution share ?alike
cc-by-sa            namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung   namensnennung nicht ?kommerziell
cc-by-sa            partage         attribution partage dans les mêmes conditions
cc-by-nc            commerciale     attribution pas d(’| )utilisation commerciale
cc-by-sa            atribución,reconocimiento (atribución|reconocimiento) compartir ?igual
cc-by-nc            atribución,reconocimiento (atribución|reconocimiento) no ?comercial
cc-by               cc,commons      cc by licen[sc]e|under (a |the )?cc by|creative commons attribution
creative-commons    commons         creative commons
public-domain       domain          (released|placed|dedicated) (in|into|to) the public domain
public-domain       domain          (work|file|code|software|text) is (in the )?public domain
public-domain       gemeinfrei      ist gemeinfrei
"""


def _parse_signatures(table: str, confidence: float) -> list[Signature]:
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(label, tuple(keywords.split(",")), pattern, confidence)
        for label, keywords, pattern in lines
    ]


SIGNATURES = (
    *_parse_signatures(_MACHINE_READABLE_TAGS, 1.0),
    *_parse_signatures(_LICENSE_WORDING, 0.95),
    *_parse_signatures(_LICENSE_URLS, 0.9),
    *_parse_signatures(_NAMES_WITH_VERSION, 0.85),
    *_parse_signatures(_RIGHTS_RESERVED_NOTICES, 0.7),
    *_parse_signatures(_NAMES, 0.6),
)
