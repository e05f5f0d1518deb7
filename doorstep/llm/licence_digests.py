"""Precomputed digests of licences too long to embed as text, keyed by SPDX identifier.

Each value is the ``digest`` that ``scan_licences`` returns for the published text. Licences that
end with a "how to apply" appendix have two more digests: one without the appendix, and one that
also omits the end-of-terms line. Rewrapping a text does not change its digest, unless it splits a
copyright line or moves a section number to or from the start of a line.
"""

LONG_LICENCE_DIGESTS = {
    "Apache-2.0": [
        "0749610a78259d76009a76118733627086b1b11e7443e83d06f0a3fa9aca5d95",
        "a7c807bfdc58531154e513c1ee428b4831125fc73c75412a5256fe1b3b1e37d1",
        "e5910baa6f57509aabc97a190ce2aa8c3ed90e6897862189de44a0206c2c322b",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["96f9909b1c26ff4d6d461d1558dc6ba19659a0d3afb2408d623676f0e8a29d4c"],
    "GFDL-1.2-only": [
        "14d7cb1f2f4ab09c5b38733a11c56491926bbc58cc236c129d09cbcf088a7325"
    ],
    "GFDL-1.3-only": [
        "2eb68d3aa5766687531e81d62cf23da9b0d5570c3ccad7ae77ef0453014de39a"
    ],
    "GPL-1.0-only": [
        "4f0d8f06d4840e26f06a5143570ffc7ae830894f8bb4ccb0b14d72f00ca39906",
        "ed6fa0792943aa3191794cb45ca06915b44df9646495141bbe8b822eb54c6605",
        "77a612971a201a667231448042733351ca0cc45bc61dc783dcacc0786abb7bca",
    ],
    "GPL-2.0-only": [
        "7b8b23c5ad45f1e6a11912a397097cb034a4d4de178929a017a46b378f8218a0",
        "06143679bb24e36da35515f18e869f1cfafb4c0d516967c0018a0bc506af500f",
        "9b082f78774b76b0663639c2754c4c2513eb0b6a0c5867cc12bcbb44b97a9a45",
    ],
    "GPL-3.0-only": [
        "dbeadff966b82af73f7090928835d79f249574353c28a280d7851177c26de2b4",
        "37d119492a85f073ce62aeaa683cdccd4b1e9f3ab9e6e4f0dbd85f7110c38de8",
        "1093bcaddd6ceced7beedce754f2f42a9ce0aad64b02fee9f753eaa74e2a906b",
    ],
    "LGPL-2.0-only": [
        "ce1e547a95085c289d8c39b56f50f9766707baed03cff36cdd01ec21a9555b47",
        "49d9ceecefca00eb05373c1f66d5826a0c3071ce469ac27ff7dfb50153e9d098",
        "fd742490c876207ba60eda2255c5898ee34dbe0c5639416c2af6b94f21c6e9b5",
    ],
    "LGPL-2.1-only": [
        "f669a828bec8bb65363653ade6f29db2a2d034f00daeca213f7002fcafaa5385",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
        "cf6186a13ffc54f038ae6ac58dafc06098c6e3457174c76664968ec27e242900",
    ],
    "LGPL-3.0-only": [
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a"
    ],
    "MPL-1.1": ["19c2dd80448a97618dd76df003f2d98513a5767998b86e063165f2817dec87a7"],
    "MPL-2.0": ["c22ebcd2510e58655e14cefd869e8ca353144749e7e76e44b26a623b5ec6cf79"],
}
